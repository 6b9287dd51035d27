"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix at unit borders and put in another order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.llm.common import texts

#: A line with its line end; the last one may lack it.
LINE = r"[^\n]*\n|[^\n]+"
#: What marks the prefix, the suffix and the middle.
SENTINELS = ("<P>", "<S>", "<M>")
EXAMPLE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _checked(sentinels: tuple[str, str, str]) -> tuple[str, str, str]:
    """Refuse sentinels that could also arise where a text ends and a sentinel begins."""
    if len(set(sentinels)) < 3 or not all(sentinels) or any(s[0] in other[1:] for s in sentinels for other in sentinels):
        raise ValueError(f"sentinels must differ, and none may hold another's first character after its own: {sentinels}")
    return sentinels


def fill_in_middle(documents: DataFrame, seed: int = 7, unit: str = LINE, sentinels: tuple[str, str, str] = SENTINELS,
                   rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """``output`` of every text with its ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``.

    ``unit`` is a pattern whose repetitions cover the text; ``n`` counts them, and both cuts lie between units or at an
    end. They and the form follow from a hash of ``seed`` and ``doc_id``, so repeated ids are cut by the same numbers.
    ``rate`` is the percentage of texts to reorder and ``suffix_first`` that of ``spm`` among them. An empty or null
    text, one that holds a sentinel and one that the units don't cover stay plain. A null id counts as an empty one.
    """
    p, s, m = _checked(sentinels)
    whole = regex.compile(f"({unit})*")

    def cut(doc_id, text: str) -> tuple:
        digest = hashlib.sha256(f"{seed}:{'' if pd.isna(doc_id) else int(doc_id)}".encode()).hexdigest()
        one, other, chosen, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        found = whole.fullmatch(text)
        ends = [0, *found.ends(1)] if found and text else [0]
        n = len(ends) - 1
        if not n or chosen % 100 >= rate or p in text or s in text or m in text:
            return doc_id, n, "plain", None, None, text
        a, b = sorted((ends[one % (n + 1)], ends[other % (n + 1)]))
        if order % 100 < suffix_first:
            return doc_id, n, "spm", a, b - a, f"{s}{text[b:]}{p}{text[:a]}{m}{text[a:b]}"
        return doc_id, n, "psm", a, b - a, f"{p}{text[:a]}{s}{text[b:]}{m}{text[a:b]}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [cut(doc_id, text) for doc_id, text in zip(batch["doc_id"], batch["text"])]
            frame = pd.DataFrame(rows, columns=[column.split()[0] for column in EXAMPLE.split(", ")])
            yield frame.astype({"doc_id": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return texts(documents).mapInPandas(run, EXAMPLE)


def restore(output: str, form: str, sentinels: tuple[str, str, str] = SENTINELS) -> str:
    """The text that ``fill_in_middle`` made ``output`` from."""
    p, s, m = sentinels
    if form == "plain":
        return output
    first, second = (p, s) if form == "psm" else (s, p)
    one, rest = output[len(first) :].split(second, 1)
    other, middle = rest.split(m, 1)
    return one + middle + other if form == "psm" else other + middle + one


def restored(examples: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """The examples with the ``text`` that each was made from, read back from ``output`` and ``form`` alone."""
    schema = StructType([*examples.schema, StructField("text", StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[restore(output, form, sentinels) for output, form in zip(batch["output"], batch["form"])])

    return examples.mapInPandas(run, schema)
