"""One written form for the values that linkage compares, and likely misspellings among them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pairlens.functions.columns import strict_date

SPACE = r"\p{IsWhite_Space}"
NAME_COLUMNS = ("full_name", "first_name", "surname", "birth_place")


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def _filled(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, rf"\A{SPACE}+|{SPACE}+\z", "")


def plain_text(column: str) -> Column:
    """Lower case, composed characters, single spaces; null when nothing is left."""
    lower = F.lower(column)
    # Only text beyond ASCII can need composing, so only that leaves the JVM.
    composed = F.coalesce(_composed(F.when(lower.rlike(r"[^\x00-\x7F]"), lower)), lower)
    return _filled(_stripped(F.regexp_replace(composed, f"{SPACE}+", " ")))


def name_order(name: Column) -> Column:
    """'smith, ann' as 'ann smith': text around exactly one comma changes places."""
    parts = F.split(name, ",", -1)
    last, first = _stripped(parts[0]), _stripped(F.get(parts, F.lit(1)))
    return F.when((F.size(parts) == 2) & (last != "") & (first != ""), F.concat_ws(" ", first, last)).otherwise(name)


def iso_date_text(column: str) -> Column:
    """``yyyy-MM-dd`` from that form or ``dd/MM/yyyy``; null unless it is a real day."""
    text = F.regexp_replace(_stripped(F.col(column)), r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(strict_date(text).isNotNull(), text)


def spaced_postcode(column: str) -> Column:
    """Upper case, with one space before the last three characters of a longer code."""
    code = F.regexp_replace(F.upper(column), SPACE, "")
    return _filled(F.regexp_replace(code, r"(?s)\A(.+)(.{3})\z", "$1 $2"))


def gender(column: str) -> Column:
    given = F.lower(_stripped(F.col(column)))
    return F.when(given.isin("male", "m"), "male").when(given.isin("female", "f"), "female")


def standardise(records: DataFrame) -> DataFrame:
    """Records with names, places, birth dates, postcodes and genders in one form each.

    Doing it again changes nothing. Other columns stay as they are.
    """
    plain = records.withColumns({c: plain_text(c) for c in NAME_COLUMNS})
    return plain.withColumns({"full_name": name_order(F.col("full_name")), "dob": iso_date_text("dob"),
                              "postcode_fake": spaced_postcode("postcode_fake"), "gender": gender("gender")})


def one_edit_corrections(values: DataFrame, ratio: float = 10) -> DataFrame:
    """Values one edit away from a value of the same column that ``ratio`` times as many records hold.

    ``values`` has (column_name, value, records), each value once per column.
    An edit inserts, deletes or replaces a character, or swaps two neighbours.
    Values one edit apart become equal once at most one character is taken out
    of each, so both are joined on what remains, and the places of the
    characters taken out tell whether it is one edit. Few values share a
    remainder: one for each character that can be put back into it.
    """
    whole = F.array(F.struct(F.col("value").alias("rest"), F.lit(0).alias("place"), F.lit("").alias("taken")))
    cut = F.transform(F.sequence(F.lit(1), F.length("value")), lambda i: F.struct(
        F.concat(F.col("value").substr(F.lit(1), i - 1), F.col("value").substr(i + 1, F.length("value"))).alias("rest"),
        i.alias("place"), F.col("value").substr(i, F.lit(1)).alias("taken")))
    rests = values.where("value <> ''").select("column_name", "value", "records", F.inline(F.concat(whole, cut)))
    common = rests.select("column_name", "rest", F.col("value").alias("correction"),
                          F.col("records").alias("correction_records"), F.col("place").alias("other_place"),
                          F.col("taken").alias("other_taken"))
    place, other = F.col("place"), F.col("other_place")
    one_edit = (((place == 0) != (other == 0)) | (place == other)
                | ((F.abs(place - other) == 1) & (F.col("taken") == F.col("other_taken"))))
    near = (rests.join(common, ["column_name", "rest"])
            .where((F.col("value") != F.col("correction")) & one_edit
                   & (F.col("correction_records") >= F.col("records") * ratio)))
    best = F.min(F.struct((-F.col("correction_records")).alias("fewer"), "correction")).alias("best")
    return (near.groupBy("column_name", "value", "records").agg(best)
            .select("column_name", "value", "records", "best.correction",
                    (-F.col("best.fewer")).alias("correction_records")))
