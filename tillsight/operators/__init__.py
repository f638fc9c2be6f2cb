"""DataFrame operators and fitted models. Writing output is left to the jobs in ``plans``."""
