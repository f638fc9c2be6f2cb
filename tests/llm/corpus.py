"""Small synthetic test corpora, generated from invented syllables, mock junk and mock insults."""

from __future__ import annotations

from itertools import product
from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string"
FUNCTION_WORDS = "the of and to in a is that".split()
VOCABULARY = [
    "".join(parts)
    for parts in product(["ba", "ke", "li", "mo", "nu", "ré", "sta", "wen"], repeat=3)
]
INSULTS = "dolt oaf nitwit numbskull dunce".split()


def prose(random: Random, words: int) -> str:
    return " ".join(
        random.choice(FUNCTION_WORDS if random.random() < 0.3 else VOCABULARY)
        for _ in range(words)
    )


def junk(random: Random, words: int) -> str:
    """Generate low-quality text using symbol noise, all-caps exclamations or repeated words."""
    tokens = prose(random, words).split()
    return random.choice(
        [
            "### ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(f"{word} " * 6 for word in tokens),
        ]
    )


def insulting(random: Random, words: int) -> str:
    tokens = prose(random, words).split() + random.choices(INSULTS, k=2 + words // 50)
    random.shuffle(tokens)
    return " ".join(tokens)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, unusual characters, and duplicate rows and keys."""
    random = Random(7)
    duplicate_text = prose(random, 60)
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\n "),
        (None, prose(random, 70)),
        (None, None),
        (9003, prose(random, 450_000)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9004, prose(random, 55)),
        (
            2**62,
            "İß\x00 ǅ\u00a0e\u0301 😀 漢字\x0b\x1c<|endoftext|> it's 3.14,\r\n  END.",
        ),
    ]


def sort_rows(rows) -> list[tuple]:
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
