"""Synthetic text samples and pure-Python reference implementations shared across tests."""

import random
import re
import string

import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = {
    "north": "ka ki ku ta ti tu sk rn vä jö".split(),
    "south": "la le lo ma me mo ri ro ña ció".split(),
    "east": "ж щ да не по ст ов ий ка ры".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "one",
    "  two  Words \t",
    "It's 12,345.60 -- isn't it?\r\nThey'll see.\x0b\x0c",
    "<s> </s> <unk> <0x41> <|endoftext|>x <|startoftext|>",
    "▁marked▁▁spaces ▁",
    "no\xa0break\xa0 \xa0 wide　  \n\x85 end\x1c \x1f",
    "é ́ İSTANBUL ΟΔΟΣ ǅ ß",
    "日本語のテキスト、句読点。🙂👩‍👩‍👧 \U0010fffd\x00�",
    " " * 1000 + "x",
    "a" * 5001,
    "ab" * 700 + " " + "=" * 2000 + "-" * 333,
]


def generate_text(seed, num_words, language="north", line_words=None):
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(num_words)
    ]
    step = line_words or max(num_words, 1)
    return "\n".join(" ".join(words[n : n + step]) for n in range(0, num_words, step))


def replace_random_words(text, seed, num_replacements):
    """Replace `num_replacements` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def collect_sorted_by_id(df, *columns):
    """Collect the given columns, ordered by the DataFrame's first column."""
    rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def read_table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def lower_words(text):
    return WORD_PATTERN.findall((text or "").translate(TO_LOWER))


def reference_component_ids(num_nodes, edges):
    """Label nodes 0 to `num_nodes` - 1 with the smallest node ID in their connected component."""
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids
