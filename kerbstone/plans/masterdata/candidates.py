"""Generate candidate premises for each licence and compute their match features.

Candidates come from blocking keys: combinations of name, address and coordinates. Each key yields at most one
candidate, the premises that holds a majority among the rows with that key and a known premises. This prevents
fan-out from keys shared by thousands of premises, as in a chain or an arcade; more specific keys distinguish those.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.numbers import safe_divide
from kerbstone.functions.text import clean_or_null, words
from kerbstone.operators.duplicates import keep_first
from kerbstone.operators.joins import attach, matching, null_safe_join
from kerbstone.registers import premises
from kerbstone.registers.addresses import MAX_HOUSE_NUMBER_GAP, parse_address
from kerbstone.storage.scratch import ScratchSpace

# Coarse categorical features comparing a licence with a candidate. A feature is null if either value is missing.
MATCH_FEATURES = (
    "name_likeness",
    "position",
    "same_street",
    "number_gap",
    "place_votes",
    "place_share",
    "name_by_position",
)
# Maximum distance for two points to count as near, and maximum edit distance for a name to count as misspelt.
NEARBY_METRES = 25
MAX_EDIT_DISTANCE = 2

_POINT_COLUMNS = ("x", "y")
_ADDRESS_COLUMNS = ("neighbourhood", "street", "house_number")
_MATCH_ATTRIBUTES = ("name", *_ADDRESS_COLUMNS, *_POINT_COLUMNS)
_LOCATION_BLOCKING_KEYS = (_POINT_COLUMNS, _ADDRESS_COLUMNS)
_NAME_BLOCKING_KEYS = (
    (*_POINT_COLUMNS, "name"),
    ("neighbourhood", "street", "name"),
    ("neighbourhood", "name"),
)


def extract_match_attributes(raw_df: DataFrame) -> DataFrame:
    """Extract each row's number, premises id, name, address and coordinates. The placeholder name becomes null."""
    name = F.nullif(clean_or_null("rotulo"), F.lit(premises.PLACEHOLDER_NAME)).alias(
        "name"
    )
    return parse_address(raw_df, name).select("row_no", "id_local", *_MATCH_ATTRIBUTES)


def build_match_candidates(
    licences: DataFrame,
    register: DataFrame,
    reference_licences: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one row per licence and `candidate`, with the licence's own `id_local` and the `MATCH_FEATURES`.

    All three inputs come from `extract_match_attributes`. `reference_licences` are other licences already linked
    to a registered premises. They are counted alongside the register, which captures former names and shows which
    premises usually holds the licences at a shared address.
    """
    licence_keys = scratch.keep(_build_blocking_keys(licences, "row_no"))
    reference_keys = _build_blocking_keys(
        register.unionByName(reference_licences), "id_local"
    )
    vote_counts = (
        matching(reference_keys, licence_keys, ["clue"])
        .groupBy("clue", "id_local")
        .count()
    )
    top_candidates = vote_counts.groupBy("clue").agg(
        F.max_by("id_local", "count").alias("candidate"),
        F.max("count").alias("votes"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    key_matches = null_safe_join(
        licence_keys,
        scratch.keep(top_candidates.filter(F.col("share") > 0.5)),
        ["clue"],
    )

    location_key_index = F.when(
        F.col("kind") < len(_LOCATION_BLOCKING_KEYS), F.col("kind")
    )
    candidate_pairs = key_matches.groupBy("row_no", "candidate").agg(
        F.min_by("votes", location_key_index).alias("votes"),
        F.min_by("share", location_key_index).alias("share"),
        F.bool_or(
            location_key_index.isNull()
            & (F.col("kind") < len(_LOCATION_BLOCKING_KEYS + _NAME_BLOCKING_KEYS))
        ).alias("name_seen"),
    )
    premises_lookup = keep_first(register, ["id_local"], ["row_no"])
    premises_lookup = premises_lookup.select(
        F.col("id_local").alias("candidate"),
        F.struct(*_MATCH_ATTRIBUTES).alias("listed"),
    )
    features_df = attach(
        null_safe_join(candidate_pairs, licences, ["row_no"]),
        premises_lookup,
        ["candidate"],
    ).withColumns(_build_match_features())
    crossed_features_df = features_df.withColumn(
        "name_by_position", F.concat_ws(" ", "name_likeness", "position")
    )
    return crossed_features_df.select(
        "row_no", "id_local", "candidate", *MATCH_FEATURES
    )


def _build_blocking_keys(df: DataFrame, id_column: str) -> DataFrame:
    """Explode each row into its hashed blocking keys (`clue`), skipping keys with a null component.

    `kind` is the key's index: location keys come first, then name keys, then one key per word of the name.
    """

    def hash_key(columns: tuple[str, ...], *extra_columns: Column) -> Column:
        is_complete = F.least(*map(F.isnotnull, columns))
        return F.when(
            is_complete,
            F.xxhash64(
                F.lit(f"{columns} {len(extra_columns)}"), *columns, *extra_columns
            ),
        )

    word_keys = F.transform(
        F.array_distinct(words("name")), lambda word: hash_key(_POINT_COLUMNS, word)
    )
    blocking_keys = F.concat(
        F.array(*map(hash_key, _LOCATION_BLOCKING_KEYS + _NAME_BLOCKING_KEYS)),
        word_keys,
    )
    return df.select(
        id_column, F.posexplode(blocking_keys).alias("kind", "clue")
    ).dropna(subset="clue")


def _build_match_features() -> dict[str, Column]:
    candidate = F.col("listed")
    name = F.col("name")
    house_number = F.col("house_number")
    word_arrays = words(name), words(candidate["name"])
    jaccard_similarity = safe_divide(
        F.size(F.array_intersect(*word_arrays)), F.size(F.array_union(*word_arrays))
    )
    distance = F.hypot(F.col("x") - candidate["x"], F.col("y") - candidate["y"])
    gap = F.abs(house_number.cast("double") - candidate["house_number"])
    return {
        "name_likeness": (
            F.when(name == candidate["name"], "same")
            .when(
                F.levenshtein(name, candidate["name"], MAX_EDIT_DISTANCE) >= 0,
                "misspelt",
            )
            .when(F.col("name_seen"), "former")
            .when(jaccard_similarity >= 0.5, "similar")
            .when(name != candidate["name"], "other")
        ),
        "position": F.when(distance == 0, "exact")
        .when(distance <= NEARBY_METRES, "near")
        .when(distance > NEARBY_METRES, "far"),
        "same_street": (F.col("street") == candidate["street"])
        & (F.col("neighbourhood") == candidate["neighbourhood"]),
        "number_gap": F.when(gap == 0, "none")
        .when(gap <= MAX_HOUSE_NUMBER_GAP, "next door")
        .when(gap > MAX_HOUSE_NUMBER_GAP, "wide"),
        "place_votes": F.floor(F.log(4.0, "votes")).cast("string"),
        "place_share": F.round("share", 1).cast("string"),
    }
