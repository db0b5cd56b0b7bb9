"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
import re
import string

from rowfold.llm.corpus import DOCUMENT_SCHEMA

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ra ne",
    "bb": "sch ung ei ber ö pf",
    "cc": "eau ré que oi tion ç",
}
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "size score label count kept key node group length ids row rejected text_hash first block doc parts threshold "
    "listed_id learned n_tokens token gram word class offset sequence_id shard slot pool __row __place __size "
    "__bucket epoch first_word n_words place"
).split()


def generate_text(seed, num_words, lang="aa"):
    """Generate sentences with ``num_words`` words in total, biased toward short words."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{' '.join(tokens[i : i + 9]).capitalize()}." for i in range(0, num_words, 9)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(ASCII_LOWER))


def edge_case_rows():
    """Return rows covering nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    base_text = generate_text("plain", 60)
    return [
        (1, base_text, "aa", "web"),
        (1, base_text, "aa", "web"),
        (1, generate_text("same id", 40, "bb"), "bb", "web"),
        (2, base_text, "aa", None),
        (None, base_text, None, "web"),
        (None, generate_text("no id", 30), "aa", ""),
        (None, None, None, None),
        (3, None, "aa", "books"),
        (4, "", "bb", "books"),
        (5, " \t\n\x0b\x0c\r ", None, "blank"),
        (6, "12 + 34", "aa", "web"),
        (7, "Two words", "aa", "\U0001f600"),
        (8, "two\tWORDS\n", "aa", "\uffee"),
        (
            9,
            "İSTANBUL'S ΟΔΟΣ e\u0301 a\u00a0b\u2028c\x1cd\x85e \x00 漢字 <|endoftext|>x \U0001f600",
            "cc",
            "web",
        ),
        (-(2**63), generate_text("long", 30_000, "bb"), "bb", "books"),
        (2**63 - 1, "z" * 9000, "aa", None),
    ]


def documents(spark, rows, clashing=False):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""

    def build_row(doc_id, text, lang="aa", source="web"):
        return doc_id, text, lang, source, len(text) if text else None

    df = spark.createDataFrame([build_row(*row) for row in rows], DOCUMENT_SCHEMA)
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES if clashing]
    )
