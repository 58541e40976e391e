"""Replace ranges of a text inside Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, mask: str) -> Column:
    """``text`` with every range replaced by ``mask``; ranges that overlap get one mask.

    ``spans`` is an array of structs with start and stop in characters, stop
    exclusive, sorted by start.  Null or no spans leave the text as it is.
    """
    begin = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        inside = (span["start"] < done["at"]) & (done["at"] > 0)
        out = F.when(inside, done["out"]).otherwise(F.concat(done["out"], gap, F.lit(mask)))
        return F.struct(out.alias("out"), F.greatest(done["at"], span["stop"]).alias("at"))

    def close(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, cut, close)).otherwise(text)
