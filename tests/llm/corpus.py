"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

from tokenizers import Tokenizer

from liftline.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGE_SCHEMA = "page_id long, url string, html string"

SYLLABLES = {
    "aa": "ka ta ma ra na sa pa la ko to mo ro".split(),
    "bb": "sch ung keit pf tz ber ge ver ü ö ß lich".split(),
    "cc": "да но ми ра ст ов ен ка ли по ть ые".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "word",
    "Two Words",
    "12345 !!! ???",
    "we'll they're I've it's 'r 'l ''ll",
    "a  b   c\n\n\nd \n e\t\tf  ",
    "no\xa0break \xa0 x　　y \n z\x85\x1c\x1f w​᠎ ",
    "ÉCOLE École straße İstanbul ǅ ½²",
    "汉字かな한글 😀👩‍👩‍👧 é \U0001d400\U00031350",
    "<|endoftext|>a<|endoftext|> !<|endoftext|>  <|endoftext|>\n<|endof",
    "nul\0inside \\ ${x} `q` 'q' \"q\"",
]


def generate_text(n_words, seed, lang="aa"):
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(f"{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def generate_multilingual_docs(spark, n_languages=250, n_each=12):
    """Generate documents in synthetic languages with disjoint six-character alphabets."""
    rng, rows = random.Random(0), []
    for doc_id in range(n_languages * n_each):
        lang_index = doc_id % n_languages
        alphabet = [chr(0x4E00 + 6 * lang_index + offset) for offset in range(6)]
        text = " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(12))
        rows.append((doc_id, text, f"l{lang_index}", "web", len(text)))
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def documents(spark, texts, lang="aa", source="web"):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (i, text, lang, source, text and len(text) or 0) for i, text in enumerate(texts)
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def by_id(df, column):
    """Collect a column's values, sorted by the DataFrame's first column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def load_reference_encoder(name="byte_bpe_50k.json"):
    """Return a function that encodes text to token IDs using the tokenizers library directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
