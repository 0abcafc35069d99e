"""What rejected export files cost the per-image matrix until they are sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import is_nep
from dermatrix.sources.uploads import typed_from_accepted, upload_file_validation


def rejected_file_impact(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per rejected file: its sound lines, the images they touch, and those that no accepted file names.

    parsed is parsed_lines(lines), best stored beforehand, since it is read several times.
    An evaluation touches its image; a derm, characteristic or unfit reason touches the
    images of the sound evaluations it belongs to, in whichever file these are.
    Columns: fileName, kind, soundLines, images, missingImages; zeros for a file
    without sound lines.

    Both sides of the join are reduced to different keys first, so repeated lines don't multiply.
    """
    files = upload_file_validation(lines, parsed)
    rejected = files.where("NOT accepted").select("fileName", "kind", (F.col("dataLines") - F.col("malformedLines")).alias("soundLines"))
    sound = parsed.where("reason IS NULL")
    evaluations = typed_from_accepted(sound, "evaluations").where("imageId IS NOT NULL")
    bad = rejected.select("fileName")

    first = F.try_element_at("fields", F.lit(1))
    key = F.when(F.col("kind") == "derms", first).otherwise(first.try_cast("bigint").cast("string"))
    asked = sound.where("kind <> 'evaluations'").join(bad, "fileName", "left_semi").select("fileName", "kind", key.alias("key")).distinct()
    marks = F.when(is_nep("diagnosis"), "unfitReasons").otherwise("clinicalCharacteristics")
    links = F.array(
        F.struct(F.lit("derms").alias("kind"), F.col("dermId").alias("key")),
        F.struct(marks.alias("kind"), F.col("id").cast("string").alias("key")),
    )
    linked = evaluations.select("imageId", F.inline(links)).distinct()
    touched = asked.join(linked, ["kind", "key"]).select("fileName", "imageId")
    own = evaluations.join(bad, "fileName", "left_semi").select("fileName", "imageId")

    named = evaluations.join(bad, "fileName", "left_anti").select("imageId").distinct().withColumn("named", F.lit(True))
    counts = own.unionByName(touched).distinct().join(named, "imageId", "left").groupBy("fileName").agg(
        F.count(F.lit(1)).alias("images"), F.count_if(F.col("named").isNull()).alias("missingImages")
    )
    return rejected.join(counts, "fileName", "left").na.fill(0, ["images", "missingImages"])
