"""Small test corpora. All text, including insults and licence lines, is synthetic."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with the operators' own columns or that need quoting.
CLASHING_NAMES = (
    *(
        "ids",
        "words",
        "block",
        "row",
        "score",
        "predicted",
        "fingerprint",
        "component_id",
    ),
    *(
        "n_words",
        "n_hit",
        "hit_spans",
        "item_ids",
        "clean_text",
        "contaminated",
        "labels",
    ),
    *(
        "n_dropped",
        "kept_text",
        "text_hash",
        "runs",
        "start",
        "n_tokens",
        "revision",
        "sign",
    ),
    *("weights", "rank", "segment", "toxic", "a.b", "x y"),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    "!!! ... ???",
    "It's 12,345.67 -- isn't it?\r\n\tTabs\x0band\x0cfeeds \x00 \x1c end ",
    "ÉCOLE e\u0301cole ΟΔΟΣ İstanbul ǅ ß ﬁ \u0301alone. Ⅷ ½",
    "no\u00a0 break\u2003 em\u3000\nwide\u0085 next\u2028 line\u200b zero\u180e x",
    "日本語のテキスト、句読点。 😀👍🏽 \U000e0041",
    "a<|endoftext|>b\n\n<|endoftext|> <|startoftext|>. <|ENDOFTEXT|>",
    "x" * 30_000,
    "the " * 5_000,
)
INSULTS = ("blockhead", "nitwit", "dimwad", "lummox")
BOILERPLATE = "Subscribe to our newsletter for more stories like this one"
SYLLABLES = "ta re mi so lu ka ne po vi sha ran tel or in es".split()


def prose(seed, words):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    punctuation = ("", "", "", "", "", "", "", ",", ".")
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(word + rng.choice(punctuation) for word in random_words)


def rude(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for insult in rng.choices(INSULTS, k=2 + words // 50):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def make_document_table(rows, add_clashing_columns=False):
    """Build an Arrow table from (id, text) tuples with optional language and source."""
    rows = [
        dict(zip(DOCUMENT.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    table = pa.Table.from_pylist(rows, DOCUMENT)
    return _with_clashing_columns(table) if add_clashing_columns else table


def documents(spark, rows, add_clashing_columns=True):
    return spark.createDataFrame(make_document_table(rows, add_clashing_columns))


def write_edge_case_tables(path, empty=False):
    items = [prose(f"item {i}", 30) for i in range(3)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(i, 60) for i in range(60)),
        *(
            f"{prose(-i, 40)}\n  {BOILERPLATE.upper()}\r\n{BOILERPLATE}"
            for i in range(7)
        ),
        *[prose("copied", 400)] * 3,
        prose("copied", 400) + " more",
        f"{prose('a', 20)} {items[0].upper()}\nReleased under the MIT License, or CC BY-NC.",
        f"{prose('b', 900)} {items[1]} {prose('c', 900)}",
        prose("very long", 20_000),
    ]
    toxic_texts = [rude(f"rude {i}", 60) for i in range(30)]
    lang_sources = [("en", "web"), ("de", "web"), (None, "books"), ("en", None)]
    rows = [
        (3 * i - 9, text, *lang_sources[i % 4])
        for i, text in enumerate(texts + toxic_texts)
    ]
    labels = [None if i % 17 == 0 else int(i >= len(texts)) for i in range(len(rows))]
    rng = random.Random(0)
    vectors = [[rng.choice([-1, -0.3, 0, 0.5]) for _ in range(4)] for _ in range(300)]
    edge_case_vectors = [
        None,
        [1, None, 0, 0],
        [math.nan, 0, 0, 0],
        [0, -math.inf, 0, 0],
        [0, 0, 0, 0],
    ]
    vectors[:250:50] = vectors[1:6] = edge_case_vectors
    tables = {
        "documents": make_document_table(rows),
        "labels": pa.table({"doc_id": [row[0] for row in rows], "toxic": labels}),
        "benchmark": pa.table(
            {
                "item_id": [2, 10, 3, 4, 5, 6, 11],
                "text": [*items, None, "?", "two words", items[0]],
            }
        ),
        "embeddings": pa.table(
            {
                "vec_id": range(-50, 250),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            _with_clashing_columns(table[:0] if empty else table),
            path / f"{name}.parquet",
        )


def _with_clashing_columns(table):
    for name in sorted(set(CLASHING_NAMES) - set(table.column_names)):
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table
