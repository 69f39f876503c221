"""Cleaning profiles: which parsed lines each report may use.

Each report cleans its input its own way, so there is no single clean table.
A profile is a set of drop rules, a minimum field count and the values that
must parse. For every line and profile the outcome is the first that applies:

    overlong  more than 11 fields (a quoted comma or a trailing note)
    short     fewer fields than the profile needs
    filtered  one of the profile's other rules fires
    bad_year, bad_enrolled, bad_capacity   a required value does not parse
    kept

Outcomes are plain column expressions, so evaluating all six profiles costs
one scan and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FIELDS = 11

# Placeholder texts the rules look for, as they appear in exports.
UNKNOWN = "Unknown"
ARRANGED = "Arr Arr"
EARLY_SLOT = "Before 8:00AM"
LATE_SLOT = "10:00PM and Later"
PLACEHOLDER_CAPACITIES = ("0", "1")
EXCLUDED_YEAR = "2017"


def _contains(c: str, text: str) -> Column:
    # A rule on a null field does not fire.
    return F.coalesce(F.col(c).contains(text), F.lit(False))


def rule_exprs(excluded_year: str = EXCLUDED_YEAR) -> dict[str, Column]:
    """Drop rules by name; each is true when the rule fires."""
    return {
        "overlong": F.col("n_fields") > MAX_FIELDS,
        "placeholder_capacity": F.coalesce(
            F.col("capacity_raw").isin(*PLACEHOLDER_CAPACITIES), F.lit(False)
        ),
        "excluded_year": _contains("semester", excluded_year),
        "unknown_location": _contains("location", UNKNOWN),
        "arranged_location": _contains("location", ARRANGED),
        "early_slot": _contains("time_slot", EARLY_SLOT),
        "unknown_slot": _contains("time_slot", UNKNOWN),
        "late_slot": _contains("time_slot", LATE_SLOT),
    }


@dataclass(frozen=True)
class Profile:
    rules: tuple[str, ...]
    min_fields: int
    required: tuple[str, ...]


PROFILES: dict[str, Profile] = {
    # yearly enrollment trend
    "enrollment": Profile(
        ("overlong", "placeholder_capacity", "excluded_year"), 11, ("year", "enrolled")
    ),
    # department enrollment trend
    "dept": Profile(
        ("overlong", "placeholder_capacity", "unknown_location", "arranged_location", "early_slot"),
        11,
        ("year", "enrolled"),
    ),
    # seats offered per hall
    "capacity": Profile(
        ("overlong", "placeholder_capacity", "excluded_year"), 11, ("year", "capacity")
    ),
    # idle halls per time slot
    "slot": Profile(
        (
            "overlong",
            "unknown_location",
            "arranged_location",
            "early_slot",
            "unknown_slot",
            "late_slot",
        ),
        10,
        ("enrolled",),
    ),
    # seat utilization
    "utilization": Profile(
        ("overlong", "placeholder_capacity", "unknown_location", "arranged_location", "early_slot"),
        11,
        ("year", "enrolled", "capacity"),
    ),
    # under-used and over-filled sections
    "fit": Profile(
        ("overlong", "placeholder_capacity", "excluded_year", "unknown_location"),
        11,
        ("enrolled", "capacity"),
    ),
}

PROFILE_NAMES = tuple(PROFILES)
REJECT_REASONS = ("overlong", "short", "bad_year", "bad_enrolled", "bad_capacity")
OUTCOMES = ("kept", "filtered") + REJECT_REASONS


def outcome_expr(profile: str, excluded_year: str = EXCLUDED_YEAR) -> Column:
    """The outcome of a parsed line under a profile, as a text column."""
    p = PROFILES[profile]
    rules = rule_exprs(excluded_year)
    other = [rules[r] for r in p.rules if r != "overlong"]
    filtered = F.lit(False)
    for r in other:
        filtered = filtered | r
    expr = F.when(rules["overlong"], F.lit("overlong")).when(
        F.col("n_fields") < p.min_fields, F.lit("short")
    )
    expr = expr.when(filtered, F.lit("filtered"))
    for value in ("year", "enrolled", "capacity"):
        if value in p.required:
            expr = expr.when(F.col(value).isNull(), F.lit(f"bad_{value}"))
    return expr.otherwise(F.lit("kept"))


def kept_expr(profile: str, excluded_year: str = EXCLUDED_YEAR) -> Column:
    """True exactly when the profile keeps the line: a plain conjunction."""
    p = PROFILES[profile]
    rules = rule_exprs(excluded_year)
    cond = F.col("n_fields") >= p.min_fields
    for r in p.rules:
        cond = cond & ~rules[r]
    for value in p.required:
        cond = cond & F.col(value).isNotNull()
    return cond


def clean_schedule(parsed: DataFrame, profile: str, excluded_year: str = EXCLUDED_YEAR) -> DataFrame:
    """The parsed lines a profile keeps, repeats included."""
    return parsed.filter(kept_expr(profile, excluded_year))


def with_profile_flags(parsed: DataFrame) -> DataFrame:
    """Adds ``kept_<profile>`` booleans for all six profiles."""
    return parsed.select(
        "*", *[kept_expr(p).alias(f"kept_{p}") for p in PROFILE_NAMES]
    )


CLEAN_COLUMNS = [
    "profile",
    "file_name",
    "line_no",
    "semester",
    "dept",
    "location",
    "time_slot",
    "enrolled",
    "capacity",
    "year",
    "hall",
]


def clean_schedule_rows(parsed: DataFrame) -> DataFrame:
    """One row per profile and kept line, for all six profiles in one scan.

    Each line is tagged with the profiles that keep it and exploded; no
    per-profile re-scan and no union of six plans.
    """
    tags = F.array_compact(
        F.array(*[F.when(kept_expr(p), F.lit(p)) for p in PROFILE_NAMES])
    )
    return parsed.select(F.explode(tags).alias("profile"), *CLEAN_COLUMNS[1:])


def line_outcomes(parsed: DataFrame) -> DataFrame:
    """One row per line and profile with its outcome, in one scan."""
    outcomes = F.array(
        *[
            F.struct(F.lit(p).alias("profile"), outcome_expr(p).alias("outcome"))
            for p in PROFILE_NAMES
        ]
    )
    cols = [c for c in parsed.columns]
    return parsed.select(*cols, F.inline(outcomes))


def rejected_schedule_lines(parsed_with_value: DataFrame) -> DataFrame:
    """Malformed lines per profile with the reason, instead of silent drops.

    Input must carry ``value`` (see ``parse_schedule_lines(keep_value=True)``).
    Filtered and kept lines are not listed.
    """
    out = line_outcomes(parsed_with_value)
    return out.filter(F.col("outcome").isin(*REJECT_REASONS)).select(
        "profile", "file_name", "line_no", "value", F.col("outcome").alias("reason")
    )


def schedule_line_audit(parsed: DataFrame) -> DataFrame:
    """Lines per profile and outcome; outcomes with no line are absent."""
    out = line_outcomes(parsed.select("n_fields", "semester", "location", "time_slot",
                                      "enrolled", "capacity", "capacity_raw", "year"))
    return out.groupBy("profile", "outcome").agg(F.count(F.lit(1)).alias("lines"))
