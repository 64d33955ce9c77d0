"""Detect credentials and classify them as live or example by how widely they are shared.

A key from a tutorial appears under many owners, while a leaked key appears only under the owner who
leaked it. Every candidate is therefore hashed and counted across the corpus. The scan uses only
DataFrame operations and never shuffles, stores or returns a secret's value.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.llm.corpus import deduplicate_by_doc_id, sanitize_text
from tripfold.storage.scratch import materialise


class SecretRule(NamedTuple):
    """A detection rule for one kind of credential.

    The secret value is capture group ``group`` of the pattern and must end where the match ends.
    ``min_chars`` applies to the value. The reported span covers the full match, or just the value
    if ``value_only`` is set.
    """

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    value_only: bool = False


# Always reported, regardless of the verdict.
BASE_KINDS = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Reported only when the verdict is "live": well-known token prefixes, JWTs,
# passwords in URLs, and long high-entropy strings.
FURTHER_KINDS = (
    SecretRule(
        "prefixed",
        r"(?<![\w-])(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}+",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1, value_only=True),
    SecretRule("random", r"[A-Za-z0-9+/]{32,}+={0,2}"),
)

_PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)
_LEAST_BITS_PER_CHAR = 2.8
_LEAST_BITS_PER_RANDOM_CHAR = 4.2


def find_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``secrets``, sorted by start offset and then by kind.

    Each secret has ``start`` and ``end`` offsets (code points, end exclusive), a ``kind``, a
    ``base`` flag for base kinds, the SHA-256 ``fingerprint`` of its value, the ``n_repositories``
    and ``n_owners`` that share the value, and a ``verdict``:

    - ``example``: shared by at least ``example_owners`` owners, or by multiple owners across at
      least ``example_repositories`` repositories
    - ``placeholder``: owner-specific, but not random enough or an obvious dummy value
    - ``live``: owner-specific and high-entropy

    The span of an assignment includes the key name, as in ``token = 'value``. The value itself
    always runs from ``value_start`` to ``end``.

    ``repository`` and ``owner`` are column names. Null counts as one distinct owner, or as one
    distinct repository within an owner. Null and empty texts yield an empty list. Null and
    duplicate ids are handled by :func:`~tripfold.llm.corpus.deduplicate_by_doc_id`.
    """
    docs = deduplicate_by_doc_id(docs).select(
        F.col("doc_id").cast("long"),
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        sanitize_text().alias("text"),
    )
    candidates = materialise(_find_candidates(docs))
    # Once materialised, neither side of the join is an aggregate, so Spark can split a skewed key.
    with_counts = candidates.join(
        materialise(_count_owners_and_repositories(candidates)), "fingerprint"
    )
    n_owners = F.col("n_owners")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (F.col("n_repositories") >= example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    fields = (
        "start",
        "rank",
        "end",
        "kind",
        "base",
        "fingerprint",
        "n_repositories",
        "n_owners",
    )
    sorted_secrets = F.sort_array(
        F.collect_list(F.struct(*fields, "verdict", "value_start"))
    )
    secrets_by_doc = (
        with_counts.withColumn("verdict", verdict)
        .filter("base OR verdict = 'live'")
        .groupBy("doc_id")
        .agg(
            F.transform(sorted_secrets, lambda secret: secret.dropFields("rank")).alias(
                "secrets"
            )
        )
    )
    all_docs = docs.select("doc_id").join(secrets_by_doc, "doc_id", "left")
    return all_docs.withColumn("secrets", F.coalesce("secrets", F.array()))


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per match that meets ``min_chars``, with its span and hashed value."""
    rules = (*BASE_KINDS, *FURTHER_KINDS)
    matches = F.concat(
        *(_extract_matches(rule, rank) for rank, rule in enumerate(rules))
    )
    value = F.col("value")
    candidates = docs.select(
        "doc_id", "repository", "owner", F.inline(matches)
    ).withColumns(
        {
            "fingerprint": F.sha2(value, 256),
            "n_chars": F.length(value),
            "looks_live": _is_likely_real_secret(value, F.col("kind")),
        }
    )
    cumulative_window = Window.partitionBy("doc_id", "rank").orderBy("number")
    return (
        candidates.drop("value")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .filter(F.col("n_chars") >= F.col("min_chars"))
        .withColumn("start", F.col("end") - F.col("span_chars"))
        .withColumn("value_start", F.col("end") - F.col("n_chars"))
        .withColumn("base", F.col("rank") < len(BASE_KINDS))
        .drop("number", "advance", "span_chars", "n_chars", "min_chars")
    )


def _extract_matches(kind: SecretRule, rank: int) -> Column:
    """Extract a rule's matches in order. ``advance`` is the distance between consecutive ends."""
    text, pattern = F.col("text"), F.lit(kind.pattern)
    parts = F.arrays_zip(
        F.split(text, kind.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, kind.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part, index: F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(rank).alias("rank"),
            F.lit(kind.min_chars).alias("min_chars"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["value" if kind.value_only else "whole"]).alias("span_chars"),
            part["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(kind.pattern), matches).otherwise(F.array())


def _is_likely_real_secret(value: Column, kind: Column) -> Column:
    def add_entropy(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(value, char)) / F.length(value)
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy)
    has_mixed_chars = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    is_high_entropy = F.when(
        kind == "random", has_mixed_chars & (entropy >= _LEAST_BITS_PER_RANDOM_CHAR)
    )
    return ~value.rlike(_PLACEHOLDER) & is_high_entropy.otherwise(
        entropy >= _LEAST_BITS_PER_CHAR
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per fingerprint, aggregating before each shuffle."""
    distinct_repositories = candidates.select(
        "fingerprint", "owner", "repository"
    ).distinct()
    return (
        distinct_repositories.groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners"))
    )
