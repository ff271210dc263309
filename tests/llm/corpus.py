"""Small test corpora. All text is synthetic, including the edge cases."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "word",
    " Two  Words ",
    "ÉCOLE École école İstanbul ΟΔΟΣ ß J̌ é",
    "中文 没有空格的一句话 🙂👨‍👩‍👧 a\x00b \x1c",
    "it's 12,345.6... don't.Stop,now <|endoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x0A>",
    "no break  　  wide  ▁ mark▁ ▁▁x\x85  y",
    "line\r\nline\n\n\n  indented\n    more \r end ",
    "x" * 5000,
    "la " * 3000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(
            "ka re to mi su na lo pe di wu".split()[int(digit)]
            for digit in str(word_id)
        )
        for word_id in word_ids
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an ID with two texts and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(-1, 90_000)], first_id))
    duplicate_row = (first_id + 100, generate_text(-102, 40))
    shared_id = first_id + 101
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text(-103, 30)),
        (shared_id, generate_text(-104, 30)),
        (None, generate_text(-105, 30)),
    ]


def with_conflicting_columns(docs_df):
    """Add columns whose names collide with the operators' internal columns."""
    column_names = "key start end words size label node unit window value content doc variant copies spans n_tokens".split()
    return docs_df.selectExpr(
        "*", *(f"'own' AS `{name}`" for name in [*column_names, "odd.name"])
    )
