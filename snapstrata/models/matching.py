"""Fuzzy matching of customer accounts that belong to one person despite typos and name or address changes.

A profile is a distinct combination of name, birthday and address in an account's history. Accounts with
identical profiles are each paired with the lowest customer key, which then represents the group. Distinct
profiles that match on one of the ``BLOCKING_RULES`` are scored pairwise, since similarity is not transitive.

Every other pair that can reach ``REVIEW_SCORE`` is scored too. Pairs with unrelated birthdays cannot reach it.
That leaves equal birthdays, and birthdays that are missing or one typo apart, which also require a similar name.

These candidates far outnumber the matches, so they are never materialized or shuffled. The task that generates
a pair bounds its score by character overlap, and computes edit distances only if the bound meets the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bit_count,
    bool_or,
    coalesce,
    col,
    concat,
    date_format,
    desc,
    exp,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    split,
    struct,
    upper,
    when,
)

from snapstrata.functions.columns import any_null
from snapstrata.jobs.customers import UNKNOWN_BIRTHDAY
from snapstrata.names import GOLD
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.joins import lookup_join, salted_join, tiled_self_join
from snapstrata.operators.ordered import number_rows
from snapstrata.operators.stacking import union_all
from snapstrata.plans.lake import Lake
from snapstrata.retail import CUSTOMER
from snapstrata.session import materialize
from snapstrata.sources.snapshots import read_snapshots, read_table

# (exact-match fields, optional field that may differ by one character). Matching pairs are output regardless of score.
BLOCKING_RULES = (
    (("given_name", "birthday"), "surname"),
    (("surname", "birthday"), "given_name"),
    (("given_name", "birthday", "address"), None),
    (("surname", "birthday", "address"), None),
    (("given_name", "surname", "address"), None),
)
# Log-odds weights for full agreement and full disagreement on each field. People marry and move,
# so a different surname or address is penalized less than a different given name or birthday.
MATCH_WEIGHTS = {
    "given_name": (3.5, -5.0),
    "surname": (4.0, -1.0),
    "birthday": (5.0, -5.0),
    "address": (4.5, -0.5),
}
_PRIOR_LOG_ODDS = -8.0
# Below this similarity, two values count as entirely different.
_UNRELATED_SIMILARITY = 0.5
_BIRTHDAY_TYPO_SIMILARITY = (1 + _UNRELATED_SIMILARITY) / 2
MERGE_SCORE, REVIEW_SCORE = 0.95, 0.5
_MIN_REVIEW_WEIGHT = math.log(REVIEW_SCORE / (1 - REVIEW_SCORE)) - _PRIOR_LOG_ODDS
_NAME_FIELDS = ("given_name", "surname")
# Longer names would generate too many blocking hashes, so they all share one block.
_LONG_NAME_LENGTH = 32
_TEXT_FIELDS = (*_NAME_FIELDS, "address")
_CHAR_MASK_PARTS = ("letters", "spare", "length")
_SIMILARITY_COLUMNS = [f"{field}_similarity" for field in MATCH_WEIGHTS]
# Pruning a pair is far cheaper than replicating a profile to another tile, so tiles are large.
_TILE_ROWS = 4096
# Prevents rounding errors from pruning a pair that lies exactly on a threshold.
_EPSILON = 1e-9


def customer_fuzzy_matching(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write candidate account pairs with per-field similarities, a ``score`` from 0 to 1 and a ``decision``."""
    matches = match_accounts(read_snapshots(spark, data_dir, CUSTOMER))
    return Lake.open(spark, lake_dir).store(GOLD, "customer_matches", matches)


def typed_account_matching(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run the same matching as ``customer_fuzzy_matching`` on manually entered accounts."""
    matches = match_accounts(read_table(spark, data_dir, "customer_accounts"))
    return Lake.open(spark, lake_dir).store(GOLD, "typed_account_matches", matches)


def match_accounts(customers: DataFrame) -> DataFrame:
    """Return the account pairs to merge or review, plus those that match a blocking rule.

    The input may span any number of loads. Each account pair is scored by its best-matching pair of profiles.
    """
    scored = union_all(
        _score_pairs(pairs)
        for pairs in _generate_candidate_pairs(_build_profiles(customers))
    )
    best_matches = first_row_per_group(
        scored,
        ["customer_key_a", "customer_key_b"],
        desc("score"),
        *_SIMILARITY_COLUMNS,
    )
    score = col("score")
    decision = (
        when(score >= MERGE_SCORE, "merge")
        .when(score >= REVIEW_SCORE, "review")
        .otherwise("distinct")
    )
    return best_matches.withColumn("decision", decision)


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Score cross-account profile pairs, keeping those flagged ``looks_alike`` or reaching ``REVIEW_SCORE``."""
    similarities = pairs.filter("a.customer_key < b.customer_key").select(
        col("a.customer_key").alias("customer_key_a"),
        col("b.customer_key").alias("customer_key_b"),
        "looks_alike",
        *(_similarity(field).alias(f"{field}_similarity") for field in MATCH_WEIGHTS),
    )
    log_odds = sum(map(_match_weight, MATCH_WEIGHTS), lit(_PRIOR_LOG_ODDS))
    return (
        _with_pushdown_barrier(similarities)
        .withColumn("score", 1 / (1 + exp(-log_odds)))
        .filter(col("looks_alike") | (col("score") >= REVIEW_SCORE))
        .drop("looks_alike")
    )


def _with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    A filter on the score would otherwise duplicate each edit distance inside the join loop and
    make that loop too large for the JVM to compile.
    """
    return df.select(inline(array(struct("*"))))


def _generate_candidate_pairs(profiles: DataFrame) -> list[DataFrame]:
    """Return overlapping sets of candidate profile pairs (``a``, ``b``) with a ``looks_alike`` flag."""
    fields = list(MATCH_WEIGHTS)
    max_weight = sum(
        when(isnull(field), 0).otherwise(reward)
        for field, (reward, _) in MATCH_WEIGHTS.items()
    )
    profiles = materialize(
        profiles.filter(max_weight >= _MIN_REVIEW_WEIGHT), "profiles"
    )
    deduped = profiles.groupBy(fields).agg(F.min("customer_key").alias("customer_key"))
    deduped = materialize(
        _with_char_masks(number_rows(deduped, profiles.columns, "number")),
        "distinct-profiles",
    )
    profile = struct(*profiles.columns)
    exact_matches = profiles.select(struct(*fields).alias("same"), profile.alias("b"))
    exact_matches = lookup_join(
        exact_matches,
        deduped.select(struct(*fields).alias("same"), profile.alias("a")),
        "same",
        "inner",
    )
    return [
        *(
            pairs.withColumn("looks_alike", lit(True))
            for pairs in (exact_matches, _pairs_by_blocking_key(deduped))
        ),
        *(
            pairs.withColumn("looks_alike", lit(False))
            for pairs in (_pairs_by_birthday(deduped), _pairs_missing_birthday(deduped))
        ),
    ]


def _pairs_by_blocking_key(profiles: DataFrame) -> DataFrame:
    """Return pairs that share a blocking key. Each profile has many keys, so the self-join carries only its row number."""
    blocking_keys = _repartition_for_fanout(profiles, "number").select(
        "number", explode(_blocking_keys()).alias("signature")
    )
    pairs = tiled_self_join(
        materialize(blocking_keys, "signatures"), ["signature"], "number"
    )
    id_pairs = pairs.selectExpr("a.number AS low", "b.number AS high").distinct()
    profile_lookup = profiles.select("number", struct("customer_key", *MATCH_WEIGHTS))
    return lookup_join(
        lookup_join(id_pairs, profile_lookup.toDF("low", "a"), "low"),
        profile_lookup.toDF("high", "b"),
        "high",
    )


def _pairs_by_birthday(profiles: DataFrame) -> DataFrame:
    """Return pairs that may reach ``REVIEW_SCORE`` and whose birthdays are equal or one typo apart."""
    variants = profiles.dropna(subset="birthday").withColumn(
        "day", explode(_birthday_variants())
    )
    variants = variants.withColumn("is_exact", col("day") == col("birthday"))
    typo_weight = _weight_from_similarity("birthday", lit(_BIRTHDAY_TYPO_SIMILARITY))
    birthday_weight = when(
        col("a.is_exact") & col("b.is_exact"), MATCH_WEIGHTS["birthday"][0]
    ).otherwise(typo_weight)
    return _prune_pairs(
        tiled_self_join(variants, ["day"], "number", _TILE_ROWS), birthday_weight
    )


def _pairs_missing_birthday(profiles: DataFrame) -> DataFrame:
    """Return pairs that may reach ``REVIEW_SCORE`` despite a missing birthday."""
    pairs = union_all(
        _prune_pairs(_pairs_by_similar_name(profiles, field), lit(0))
        for field in _NAME_FIELDS
    )
    return pairs.selectExpr(
        "IF(a.number < b.number, a, b) AS a", "IF(a.number < b.number, b, a) AS b"
    )


def _pairs_by_similar_name(profiles: DataFrame, field: str) -> DataFrame:
    """Pair each profile ``a`` that has no birthday once with every profile ``b`` that has a similar name in ``field``."""
    named_profiles = profiles.dropna(subset=field).select(
        field, struct("*").alias("profile")
    )
    similar_names = materialize(_find_similar_names(profiles, field), "close-names")
    missing_birthday = lookup_join(
        named_profiles.filter("profile.birthday IS NULL"), similar_names, field, "inner"
    ).select("close_name", "profile")
    return salted_join(
        missing_birthday.toDF("name", "a"),
        named_profiles.toDF("name", "b"),
        ["name"],
        "b.number",
        _TILE_ROWS,
    )


def _find_similar_names(profiles: DataFrame, field: str) -> DataFrame:
    """Map the names of profiles with no birthday to each similar ``close_name``, comparing distinct names only."""
    name_columns = [field, *(f"{field}_{part}" for part in _CHAR_MASK_PARTS)]
    names = (
        profiles.dropna(subset=field)
        .groupBy(name_columns)
        .agg(bool_or(isnull("birthday")).alias("is_undated"))
    )
    blocking_hash = explode(_name_blocking_hashes(field)).alias("sketch")
    hashed_names = _repartition_for_fanout(names, field).select(
        blocking_hash, struct(*name_columns).alias("b"), "is_undated"
    )
    hashed_names = materialize(hashed_names, "sketches")
    missing_birthday = hashed_names.filter("is_undated").selectExpr("sketch", "b AS a")
    pairs = salted_join(
        missing_birthday,
        hashed_names.drop("is_undated"),
        ["sketch"],
        f"b.{field}",
        _TILE_ROWS,
    )
    min_similarity = 1 - _max_edit_ratio(field) - _EPSILON
    similar_pairs = pairs.filter(
        (_similarity_upper_bound(field) >= min_similarity)
        & (_similarity(field) >= min_similarity)
    )
    return similar_pairs.selectExpr(f"a.{field}", f"b.{field} AS close_name").distinct()


def _repartition_for_fanout(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition to a fixed count. Each row explodes into many hashes, so input size underestimates the work."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_column
    )


def _with_char_masks(profiles: DataFrame) -> DataFrame:
    """Add each text field's length, 64-bit character mask and number of bit collisions.

    The first 39 bits distinguish digits and Latin letters. Repeated characters share the remaining bits.
    """
    bit_index_template = "IF(repeats = 0, code % 39, 39 + (code + 7 * repeats) % 25)"
    for field in _TEXT_FIELDS:
        repeats = f"(place - length(replace(left({field}, place), letter)))"
        bit_index = bit_index_template.replace("code", "ascii(letter)").replace(
            "repeats", repeats
        )
        bits = f"transform(split({field}, ''), (letter, place) -> shiftleft(1L, {bit_index}))"
        profiles = profiles.withColumn(
            f"{field}_letters", expr(f"reduce({bits}, 0L, (seen, bit) -> seen | bit)")
        )
        collisions = length(field) - bit_count(f"{field}_letters")
        profiles = profiles.withColumns(
            {f"{field}_length": length(field), f"{field}_spare": collisions}
        )
    return profiles


def _similarity_upper_bound(field: str) -> Column:
    """Return an upper bound on ``_similarity``: each character found only in the longer string needs an edit."""
    masks, collisions, lengths = (
        [col(f"{side}.{field}_{part}") for side in "ab"] for part in _CHAR_MASK_PARTS
    )
    return (bit_count(masks[0].bitwiseAND(masks[1])) + least(*collisions)) / greatest(
        *lengths
    )


def _prune_pairs(pairs: DataFrame, birthday_weight: Column) -> DataFrame:
    """Drop pairs whose score upper bound is below ``REVIEW_SCORE``. Checking field by field lets most short-circuit."""
    margin = birthday_weight + (
        sum(MATCH_WEIGHTS[field][0] for field in _TEXT_FIELDS)
        - _MIN_REVIEW_WEIGHT
        + _EPSILON
    )
    is_candidate = lit(True)
    for field in _TEXT_FIELDS:
        margin += (
            _weight_from_similarity(field, _similarity_upper_bound(field))
            - MATCH_WEIGHTS[field][0]
        )
        is_candidate &= margin >= 0
    return _with_pushdown_barrier(pairs.filter(is_candidate).select("a", "b"))


def _build_profiles(customers: DataFrame) -> DataFrame:
    """Return each account's distinct name, birthday and address combinations, normalized to lowercase alphanumerics."""

    def normalize(column: str) -> Column:
        return nullif(
            regexp_replace(lower(upper(column)), r"[^\p{L}\p{N}]", ""), lit("")
        )

    raw_profiles = customers.select(
        "customer_key",
        "given_name",
        "surname",
        "birthday",
        "street_address",
        "zip_code",
    )
    return (
        raw_profiles.dropna(subset="customer_key")
        .distinct()
        .select(
            "customer_key",
            normalize("given_name").alias("given_name"),
            normalize("surname").alias("surname"),
            date_format(nullif("birthday", lit(UNKNOWN_BIRTHDAY)), "yyyyMMdd").alias(
                "birthday"
            ),
            concat(
                normalize("street_address"), coalesce(normalize("zip_code"), lit(""))
            ).alias("address"),
        )
        .distinct()
    )


def _blocking_keys() -> Column:
    """Return an array of a profile's hashed blocking keys.

    Two strings that differ by one substitution, deletion, insertion or transposition become equal after
    deleting at most one character from each, so a fuzzy field is hashed once per deletion variant.
    """
    hashes = []
    for rule_id, (exact_fields, fuzzy_field) in enumerate(BLOCKING_RULES):
        hash_args = f"{rule_id}, {', '.join(exact_fields)}"
        if fuzzy_field:
            deletion = f"overlay({fuzzy_field}, '', place, 1)"
            variants = f"transform(sequence(1, length({fuzzy_field}) + 1), place -> xxhash64({hash_args}, {deletion}))"
        else:
            variants = f"array(xxhash64({hash_args}))"
        hashes.append(
            when(
                ~any_null(
                    (*exact_fields, fuzzy_field) if fuzzy_field else exact_fields
                ),
                expr(variants),
            )
        )
    return array_distinct(flatten(array_compact(array(*hashes))))


def _birthday_variants() -> Column:
    """Return variants of the birthday such that any two birthdays one typo apart share a variant."""
    masked = "transform(sequence(1, length(birthday)), place -> overlay(birthday, '_', place, 1))"
    # A birthday exceeds eight characters only if its year is signed.
    deletions = f"IF(length(birthday) > 8, transform({masked}, day -> replace(day, '_')), array())"
    unmasked = array("birthday", _swap_day_and_month(col("birthday")))
    return array_union(unmasked, expr(f"concat({masked}, {deletions})"))


def _swap_day_and_month(birthday: Column) -> Column:
    return regexp_replace(birthday, "(..)(..)$", "$2$1")


def _name_blocking_hashes(field: str, prefix_length: int = 5) -> Column:
    """Return blocking hashes such that any two names within ``_max_edit_ratio`` share at least one.

    Names that differ in a fraction of their characters become equal after deleting at most that fraction
    from each, or after sorting their characters. Deletion variants are truncated to ``prefix_length``:
    a longer prefix gives more hashes and fewer false candidates, but does not affect the final matches.
    """
    edit_ratio = _max_edit_ratio(field)
    max_deletions = f"int({edit_ratio}D * length({field}))"
    deletions = f"transform(sequence(1, {prefix_length + 1}), place -> overlay(word, '', place, 1))"
    deletion_step = f"(words, step) -> array_union(words, flatten(transform(words, word -> {deletions})))"
    variants = f"reduce(array_repeat(0, {max_deletions}), array(left({field}, {prefix_length} + {max_deletions})), {deletion_step})"
    blocking_keys = f"""concat(
        IF(length({field}) <= {_LONG_NAME_LENGTH}, transform({variants}, rest -> left(rest, {prefix_length})), array()),
        IF(length({field}) >= {(1 - edit_ratio) * _LONG_NAME_LENGTH}D, array(''), array()),
        array(array_join(sort_array(split({field}, '')), '')))"""
    return array_distinct(
        expr(f"transform({blocking_keys}, sketch -> xxhash64(sketch))")
    )


def _max_edit_ratio(field: str) -> float:
    """Return the edit ratio limit for a name field in pairs with a missing birthday.

    If every name exceeds its limit, the pair cannot reach ``REVIEW_SCORE`` even with an exact address match.
    """
    required_weight = _MIN_REVIEW_WEIGHT - MATCH_WEIGHTS["address"][0]
    distances = []
    for non_null_fields in ((field,), _NAME_FIELDS):
        reward, penalty = map(sum, zip(*map(MATCH_WEIGHTS.get, non_null_fields)))
        distances.append(
            math.sqrt(max(reward - required_weight, 0) / (reward - penalty))
        )
    return max(distances) * (1 - _UNRELATED_SIMILARITY)


def _similarity(field: str) -> Column:
    """Return one minus the normalized edit distance, counting a transposition as one edit.

    Unrelated dates share many digits, so birthdays two or more edits apart have zero similarity.
    A swapped day and month counts as one typo.
    """
    left, right = col("a")[field], col("b")[field]
    edits = levenshtein(left, right)
    if field != "birthday":
        is_transposed = (edits == 2) & (
            sort_array(split(left, "")) == sort_array(split(right, ""))
        )
        return 1 - when(is_transposed, 1).otherwise(edits) / greatest(
            length(left), length(right)
        )
    is_swapped = _swap_day_and_month(left) == right
    return (
        when(edits == 0, 1.0)
        .when((edits == 1) | is_swapped, _BIRTHDAY_TYPO_SIMILARITY)
        .when(edits > 1, 0.0)
    )


def _match_weight(field: str) -> Column:
    """Return the field's log-odds weight, from its penalty (unrelated) to its reward (equal), or 0 if a value is null."""
    return _weight_from_similarity(field, col(f"{field}_similarity"))


def _weight_from_similarity(field: str, similarity: Column) -> Column:
    reward, penalty = MATCH_WEIGHTS[field]
    distance = (1 - similarity) / (1 - _UNRELATED_SIMILARITY)
    return greatest(
        lit(penalty), coalesce(reward + (penalty - reward) * distance**2, lit(0.0))
    )
