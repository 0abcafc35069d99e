"""Inter-rater agreement and attribute co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dermatrix.functions.columns import has_code, is_nep, ratio, utc_day
from dermatrix.operators.characteristics import counted_characteristics, counted_unfit_reasons
from dermatrix.operators.cleaning import counted_evaluations, known_derm_evaluations, latest_per_image_derm
from dermatrix.operators.pairs import checkpointed_members, pair_statistics, partner_counts_by_value

# SQL text of "x holds a diagnosis code": not null and not exactly 'NEP'.
CODED = "({x} IS NOT NULL AND NOT ({x} <=> 'NEP'))"


def registry_ids(derms: DataFrame) -> list[str]:
    """All derm ids, the members of derm-pair statistics."""
    rows = derms.select("id").where(F.col("id").isNotNull()).distinct().collect()
    return [r["id"] for r in rows]


def distinct_values(df: DataFrame, col: str) -> list[str]:
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().collect()
    return [r[col] for r in rows]


def diagnosis_agreement_by_derm_pair(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Per derm pair with a shared image: sharedImages, bothDiagnosed, agreed, agreement, bothNep."""
    counted = counted_evaluations(evaluations, derms)
    stats = pair_statistics(
        counted,
        ["imageId"],
        "dermId",
        "diagnosis",
        registry_ids(derms),
        {
            "bothDiagnosed": f"{CODED.format(x='{a}')} AND {CODED.format(x='{b}')}",
            "agreed": f"{CODED.format(x='{a}')} AND {CODED.format(x='{b}')} AND {{a}} = {{b}}",
            "bothNep": "{a} <=> 'NEP' AND {b} <=> 'NEP'",
        },
    )
    return stats.select(
        F.col("memberA").alias("dermA"),
        F.col("memberB").alias("dermB"),
        F.col("together").alias("sharedImages"),
        "bothDiagnosed",
        "agreed",
        ratio(F.col("agreed"), F.col("bothDiagnosed")).alias("agreement"),
        "bothNep",
    )


def diagnosis_kappa_by_derm_pair(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Cohen's kappa per derm pair over images both gave a code.

    po is the share of shared images with equal codes. pe sums, over codes c,
    the product of the two derms' shares of c among the shared images; those
    per-code counts come from partner_counts_by_value, joined with its own
    mirror image on (A, B, c).
    """
    coded = counted_evaluations(evaluations, derms).where(has_code("diagnosis"))
    members = registry_ids(derms)
    grouped = checkpointed_members(coded, ["imageId"], "dermId", "diagnosis", members) if len(set(members)) > 1 else None
    observed = pair_statistics(
        coded, ["imageId"], "dermId", "diagnosis", members, {"agreed": "{a} = {b}"}, grouped=grouped
    )
    by_code = partner_counts_by_value(coded, ["imageId"], "dermId", "diagnosis", members, grouped=grouped)
    left = by_code.where(F.col("memberA") < F.col("memberB")).select(
        F.col("memberA").alias("dermA"), F.col("memberB").alias("dermB"), "value", F.col("groups").alias("nA")
    )
    right = by_code.where(F.col("memberA") > F.col("memberB")).select(
        F.col("memberB").alias("dermA"), F.col("memberA").alias("dermB"), "value", F.col("groups").alias("nB")
    )
    expected_num = left.join(right, ["dermA", "dermB", "value"], "inner").groupBy("dermA", "dermB").agg(
        F.sum(F.col("nA") * F.col("nB")).alias("pairsEqual")
    )
    joined = observed.select(
        F.col("memberA").alias("dermA"), F.col("memberB").alias("dermB"), F.col("together").alias("images"), "agreed"
    ).join(expected_num, ["dermA", "dermB"], "left")
    n = F.col("images").cast("double")
    po = F.col("agreed") / n
    pe = F.coalesce(F.col("pairsEqual"), F.lit(0)).cast("double") / (n * n)
    return joined.select(
        "dermA",
        "dermB",
        "images",
        po.alias("observed"),
        pe.alias("expected"),
        F.when(pe != 1.0, (po - pe) / (F.lit(1.0) - pe)).alias("kappa"),
    )


def derm_agreement_trend(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Agreement and kappa per derm pair and UTC month of createdAt, each month on its own.

    Per month, image and derm the highest id counts. Columns: month, dermA,
    dermB, images both gave a code that month, agreed, agreement, expected, kappa.
    """
    month = F.trunc(utc_day("createdAt"), "month")
    known = known_derm_evaluations(evaluations, derms).where(F.col("createdAt").isNotNull()).withColumn("month", month)
    coded = latest_per_image_derm(known, "month").where(has_code("diagnosis"))
    where = (coded, ["month", "imageId"], "dermId", "diagnosis", registry_ids(derms))
    grouped = checkpointed_members(*where)
    observed = pair_statistics(*where, {"agreed": "{a} = {b}"}, keep=["month"], grouped=grouped)
    by_code = partner_counts_by_value(*where, grouped=grouped, keep=["month"])
    a = by_code.select("month", F.col("memberA").alias("dermA"), F.col("memberB").alias("dermB"), "value", F.col("groups").alias("nA"))
    b = by_code.select("month", F.col("memberB").alias("dermA"), F.col("memberA").alias("dermB"), "value", F.col("groups").alias("nB"))
    pair = ["month", "dermA", "dermB"]
    by_chance = a.where("dermA < dermB").join(b.where("dermA < dermB"), [*pair, "value"]).groupBy(*pair).agg(F.sum(F.col("nA") * F.col("nB")).alias("s"))
    joined = observed.withColumnsRenamed({"memberA": "dermA", "memberB": "dermB", "together": "images"}).join(by_chance, pair, "left")
    n, s = F.col("images"), F.coalesce("s", F.lit(0))
    return joined.select(
        *pair,
        "images",
        "agreed",
        ratio(F.col("agreed"), n).alias("agreement"),
        ratio(s, n * n).alias("expected"),
        ratio(n * F.col("agreed") - s, n * n - s).alias("kappa"),
    )


def diagnosis_confusion(evaluations: DataFrame, derms: DataFrame) -> DataFrame:
    """Pairs of different diagnoses that derms gave to the same image, and how often.

    Columns: diagnosisA, diagnosisB, images, dermPairs, eitherImages, confusion.
    Images with the same diagnoses by the same numbers of derms are counted
    first, and each such profile gives its pairs once. A profile has at most as
    many diagnoses as there are derms.
    """
    coded = counted_evaluations(evaluations, derms).where(has_code("diagnosis"))
    given = coded.groupBy("imageId", "diagnosis").agg(F.count(F.lit(1)).alias("derms"))
    image = given.groupBy("imageId").agg(F.sort_array(F.collect_list(F.struct("diagnosis", "derms"))).alias("profile"), F.sum("derms").alias("n"))
    profiles = image.where("n > 1").groupBy("profile").agg(F.count(F.lit(1)).alias("images"))
    each = profiles.select("profile", "images", F.posexplode("profile").alias("at", "a"))
    single = each.groupBy("a.diagnosis").agg(F.sum("images").alias("of"))
    later = F.explode(F.slice("profile", F.col("at") + 2, F.size("profile"))).alias("b")
    both = each.select("a", "images", later).groupBy(F.col("a.diagnosis").alias("diagnosisA"), F.col("b.diagnosis").alias("diagnosisB"))
    both = both.agg(F.sum("images").alias("images"), F.sum(F.col("images") * F.col("a.derms") * F.col("b.derms")).alias("dermPairs"))
    of_a = single.select(F.col("diagnosis").alias("diagnosisA"), F.col("of").alias("ofA"))
    of_b = single.select(F.col("diagnosis").alias("diagnosisB"), F.col("of").alias("ofB"))
    counted = both.join(of_a, "diagnosisA").join(of_b, "diagnosisB")
    either = F.col("ofA") + F.col("ofB") - F.col("images")
    return counted.select(
        "diagnosisA", "diagnosisB", "images", "dermPairs", either.alias("eitherImages"), ratio(F.col("images"), either).alias("confusion")
    )


def characteristic_agreement_by_derm_pair(
    evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame
) -> DataFrame:
    """Per derm pair and attribute: images where both marked it, agreed, agreement."""
    marks = counted_characteristics(evaluations, derms, clinical_characteristics).where(F.col("value").isNotNull())
    stats = pair_statistics(
        marks,
        ["imageId", "attribute"],
        "dermId",
        "value",
        registry_ids(derms),
        {"agreed": "{a} = {b}"},
        keep=["attribute"],
    )
    return stats.select(
        F.col("memberA").alias("dermA"),
        F.col("memberB").alias("dermB"),
        "attribute",
        F.col("together").alias("images"),
        "agreed",
        ratio(F.col("agreed"), F.col("together")).alias("agreement"),
    )


def characteristic_cooccurrence(evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame) -> DataFrame:
    """Per unordered attribute pair: counted evaluations where both are marked present."""
    present = counted_characteristics(evaluations, derms, clinical_characteristics).where(F.col("value"))
    stats = pair_statistics(present, ["id"], "attribute", "value", distinct_values(present, "attribute"), {})
    return stats.select(
        F.col("memberA").alias("attributeA"), F.col("memberB").alias("attributeB"), F.col("together").alias("evaluations")
    )


def unfit_reason_cooccurrence(evaluations: DataFrame, derms: DataFrame, unfit_reasons: DataFrame) -> DataFrame:
    """Per unordered reason pair: counted 'NEP' evaluations giving both."""
    reasons = counted_unfit_reasons(evaluations, derms, unfit_reasons).withColumn("value", F.lit(True))
    stats = pair_statistics(reasons, ["id"], "attribute", "value", distinct_values(reasons, "attribute"), {})
    return stats.select(
        F.col("memberA").alias("attributeA"), F.col("memberB").alias("attributeB"), F.col("together").alias("evaluations")
    )


def panel_reliability(evaluations: DataFrame, derms: DataFrame, clinical_characteristics: DataFrame) -> DataFrame:
    """Krippendorff's alpha of the whole panel for each thing that derms judge.

    Questions are 'unfit' (was the image fit to be judged), 'diagnosis' and 'characteristic', the
    last one per attribute. Alpha is 1 for full agreement and 0 for agreement by chance; any number
    of derms may judge an image, and missing values are left out.

    Columns: question, attribute, images (with two values or more), ratings (values on them),
    observed and expected disagreement, alpha (null if all ratings are equal).
    """
    counted = counted_evaluations(evaluations, derms)
    no_attribute = F.lit(None).cast("string").alias("attribute")
    unfit = counted.select("imageId", F.lit("unfit").alias("question"), no_attribute, is_nep("diagnosis").cast("string").alias("value"))
    coded = counted.where(has_code("diagnosis")).select("imageId", F.lit("diagnosis").alias("question"), no_attribute, F.col("diagnosis").alias("value"))
    marks = counted_characteristics(evaluations, derms, clinical_characteristics).where(F.col("value").isNotNull())
    marks = marks.select("imageId", F.lit("characteristic").alias("question"), "attribute", F.col("value").cast("string").alias("value"))
    return krippendorff_alpha(unfit.unionByName(coded).unionByName(marks), ["question", "attribute"], "imageId", "value")


def krippendorff_alpha(ratings: DataFrame, questions: list[str], unit: str, value: str) -> DataFrame:
    """Nominal alpha per question from one row per rating, without a row for any pair of ratings.

    A unit's ratings, at most one per rater, are collected into a sorted list. Units with equal
    lists are then counted, and everything else follows from those few counts.
    """
    units = ratings.groupBy(*questions, unit).agg(F.sort_array(F.collect_list(value)).alias("given"))
    profiles = units.where(F.size("given") > 1).groupBy(*questions, "given").agg(F.count(F.lit(1)).alias("units"))
    each = profiles.select(*questions, "given", "units", F.explode("given").alias("value")).groupBy(*questions, "given", "units", "value").count()
    per_profile = each.groupBy(*questions, "given", "units").agg(F.sum(F.col("count") * F.col("count")).alias("equal"))
    size = F.size("given").cast("long")
    observed = per_profile.groupBy(*questions).agg(
        F.sum("units").alias("images"),
        F.sum(F.col("units") * size).alias("ratings"),
        F.sum(F.col("units") * (size * size - F.col("equal")) / (size - 1)).alias("apart"),
    )
    totals = each.groupBy(*questions, "value").agg(F.sum(F.col("count") * F.col("units")).cast("decimal(19,0)").alias("n"))
    by_value = totals.groupBy(*questions).agg(F.sum((F.col("n") * F.col("n")).cast("decimal(38,0)")).alias("same"))
    same_question = [observed[q].eqNullSafe(by_value[q]) for q in questions]
    both = observed.join(by_value, same_question).select(*[observed[q] for q in questions], "images", "ratings", "apart", "same")
    n = F.col("ratings").cast("decimal(19,0)")
    chance = (n * n - F.col("same")).cast("double") / (n * (n - 1)).cast("double")
    found = both.select(*questions, "images", "ratings", (F.col("apart") / F.col("ratings")).alias("observed"), chance.alias("expected"))
    return found.withColumn("alpha", F.when(F.col("expected") > 0, 1 - F.col("observed") / F.col("expected")))
