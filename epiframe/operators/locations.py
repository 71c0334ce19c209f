"""Matching the countries of the count tables to covariate locations spelled differently.

Names are compared at three levels, from strict to loose, and each level sees
only names that found no counterpart before. Names that fit several others are
marked rather than guessed, so no location ever serves two countries.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.functions.columns import ENTITY

# Words that say nothing about which country is meant.
IGNORED_WORDS = {"the", "of", "republic"}


def same_spelling(name: str) -> str:
    """Lower case, composed accents, single spaces between words."""
    return unicodedata.normalize("NFC", " ".join(name.lower().split()))


def same_words(name: str) -> str | None:
    """The telling words in alphabetical order; None without any."""
    return " ".join(sorted(set(same_spelling(name).replace(",", " ").split()) - IGNORED_WORDS)) or None


def match_names(entities: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per distinct entity: the location that is meant, and the rule that found it.

    ``rule`` is 'exact', 'spelling' or 'words', 'ambiguous' where names fit
    several others, or 'none'. Both inputs have the names in their first column.
    """
    side = lambda df, is_entity: df.select(F.col(df.columns[0]).alias("name")).where(
        "name is not null").distinct().withColumn("is_entity", F.lit(is_entity))
    names = side(entities, True).unionByName(side(locations, False))

    def add_keys(batches):
        for batch in batches:
            yield batch.assign(spelling=batch["name"].map(same_spelling), words=batch["name"].map(same_words).astype(object))

    # Distinct names only, so few rows pass through Python.
    names = names.mapInPandas(add_keys, "name string, is_entity boolean, spelling string, words string").withColumns(
        {"exact": F.col("name"), "location": F.lit(None).cast("string"), "rule": F.lit(None).cast("string")})
    for level in ("exact", "spelling", "words"):
        alike = Window.partitionBy(level, F.col("rule").isNull())
        entity = F.count_if("is_entity").over(alike)
        location = F.count_if(~F.col("is_entity")).over(alike)
        names = names.withColumns({"_entities": entity, "_locations": location,
                                   "_name": F.max(F.when(~F.col("is_entity"), F.col("name"))).over(alike)})
        fits = F.col("rule").isNull() & F.col(level).isNotNull() & (F.col("_entities") > 0) & (F.col("_locations") > 0)
        alone = (F.col("_entities") == 1) & (F.col("_locations") == 1)
        names = names.withColumns({
            "location": F.when(fits & alone, F.col("_name")).otherwise(F.col("location")),
            "rule": F.when(fits, F.when(alone, level).otherwise("ambiguous")).otherwise(F.col("rule"))})
    return names.where("is_entity").select(F.col("name").alias(ENTITY), "location", F.coalesce("rule", F.lit("none")).alias("rule"))


def rename_locations(covariates: DataFrame, mapping: DataFrame) -> DataFrame:
    """Covariates of the matched locations, under the names of their entities."""
    matched = mapping.where("location is not null").select("location", ENTITY)
    return covariates.join(matched, "location").drop("location").withColumnRenamed(ENTITY, "location")
