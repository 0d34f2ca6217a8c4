"""Turn documents into fill-in-the-middle examples.

A text is a row of units: words of ASCII letters, and single other characters. Two cuts split it into prefix,
middle and suffix, which are put in another order between marks, so that a model learns to write what stands
between two given parts. To find the cuts in texts of any length, a Fenwick tree holds how many units and code
points the fixed blocks of a text have. A descent in steps of falling powers of two finds the block of a cut,
and only that block is looked at again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Code points in a block.
BLOCK = 4096


def unit_starts(text: str, start: int) -> np.ndarray:
    """Where units begin in the block from ``start`` on, counted from there."""
    before = min(start, 1)
    points = np.frombuffer(text[start - before:start + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (points | 32) - np.uint32(97) < 26
    begins = np.ones(len(points), bool)
    begins[1:] = ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins[before:])


class UnitTree:
    """A Fenwick tree over the blocks of a text, with the units and the code points that each range of blocks holds."""

    def __init__(self, text: str):
        self.text = text
        self.tree = [(0, 0)] + [(len(unit_starts(text, at)), min(BLOCK, len(text) - at)) for at in range(0, len(text), BLOCK)]
        self.units = sum(units for units, _ in self.tree)
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] = (self.tree[above][0] + self.tree[i][0], self.tree[above][1] + self.tree[i][1])

    def position(self, units: int) -> int:
        """The code point at which the first ``units`` units end."""
        block, chars, step = 0, 0, 1 << len(self.tree).bit_length()
        while step:
            if block + step < len(self.tree) and self.tree[block + step][0] <= units:
                block += step
                units -= self.tree[block][0]
                chars += self.tree[block][1]
            step >>= 1
        return chars + int(unit_starts(self.text, chars)[units]) if chars < len(self.text) else chars


def rearrange(text: str | None, draw: str, plain: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, code points of prefix and middle, and the example made of ``text``; ``draw`` is a hex digest that decides."""
    text = text or ""
    first, second, form, order = (int(draw[i:i + 8], 16) for i in (0, 8, 16, 24))
    tree = UnitTree(text)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or form % 100 >= 100 - plain:
        return tree.units, "plain", None, None, text
    a, b = sorted(tree.position(h % (tree.units + 1)) for h in (first, second))
    if order % 100 < suffix_first:
        return tree.units, "spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"
    return tree.units, "psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """An example per row of ``docs``: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, in ``suffix_first`` of a
    hundred cases) or ``plain``: unchanged, for ``plain`` of a hundred documents, for empty texts and for texts that hold a
    mark already; lengths are null then. The same ``seed`` and ``doc_id`` always draw the same cuts, so repeated rows give
    equal examples. A null text counts as empty, a null ``doc_id`` draws like an empty one; an empty table gives an empty
    one; other columns are not looked at.
    """
    @F.pandas_udf("struct<n long, form string, prefix_chars long, middle_chars long, output string>")
    def made(texts: pd.Series, draws: pd.Series) -> pd.DataFrame:
        rows = [rearrange(t, d, plain, suffix_first) for t, d in zip(texts, draws, strict=True)]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"], dtype=object)
        return out.astype({"n": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return docs.select("doc_id", made("text", draw).alias("made")).select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    rest = F.substring(output, len(PREFIX) + 1, 1 << 30)
    head = F.substring_index(rest, MIDDLE, 1)
    first = F.when(form == "psm", F.substring_index(head, SUFFIX, 1)).otherwise(F.substring_index(head, PREFIX, 1))
    second = F.substr(head, F.length(first) + 1 + len(PREFIX))
    middle = F.substr(rest, F.length(head) + 1 + len(MIDDLE))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second))
            .otherwise(F.concat(second, middle, first)))


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Make an example of every document of the folder; return its cuts, and digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(read(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
