"""Scalar building blocks, each a function returning a Spark ``Column``.

All of them are built-in expressions, so they stay inside whole-stage code
generation and Catalyst can fold, prune and push them like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse.config import DEFAULTS, Settings

_MICROS_PER_HOUR = 3_600_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(payload: Column | str, schema: T.StructType) -> Column:
    """Parse a JSON document once into a struct of the declared fields.

    FAILFAST turns a document that is not valid JSON into an error instead of
    a row of NULLs.
    """
    return F.from_json(_c(payload), schema, {"mode": "FAILFAST"})


def parse_once(
    df: DataFrame, payload: str, schema: T.StructType, *keep: str
) -> DataFrame:
    """``keep`` columns plus ``j``, the payload parsed exactly once per row.

    The parse is produced by a generator, which Catalyst does not look
    through: a later filter on a parsed field stays above it instead of being
    pushed down with a second copy of ``from_json``. Parsing is the dominant
    cost of every model, so it must happen once.
    """
    # Only the parse goes through the generator; the kept columns pass beside
    # it, so those a query does not use are still pruned from the scan.
    return df.select(*keep, F.explode(F.array(parse_json(payload, schema))).alias("j"))


def to_bigint(text: Column | str) -> Column:
    """Strict text to 64-bit integer: a fraction or garbage fails the run."""
    return _c(text).cast("bigint")


def to_int(text: Column | str) -> Column:
    """Strict text to 32-bit integer."""
    return _c(text).cast("int")


def to_bool(text: Column | str) -> Column:
    """Strict JSON boolean text to boolean."""
    return _c(text).cast("boolean")


def to_instant(text: Column | str) -> Column:
    """ISO-8601 UTC text such as ``2025-03-04T10:59:00Z`` to an instant."""
    return _c(text).cast("timestamp")


def contributor_key(
    account_id: Column | str, login: Column | str, email: Column | str
) -> Column:
    """Identity of a contributor: MD5 hex of the first identifier present.

    The account id as decimal text wins, else ``login_`` + login, else
    ``email_`` + email, else NULL. Nothing is trimmed or case-folded, so the
    same person seen by id and by email alone gives two keys.
    """
    basis = F.coalesce(
        _c(account_id).cast("string"),
        F.concat(F.lit("login_"), _c(login)),
        F.concat(F.lit("email_"), _c(email)),
    )
    return F.md5(basis)


def to_local(ts: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Instant to wall-clock time in the reporting zone (daylight saving applied).

    Relies on a UTC session zone (see ``devpulse.session.prepare``) for the
    neutral cast to ``timestamp_ntz``.
    """
    return F.convert_timezone(
        F.lit("UTC"), F.lit(settings.tz), _c(ts).cast("timestamp_ntz")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed number of clock-hour boundaries crossed from start to end.

    10:59 to 11:01 is 1 and 10:01 to 10:59 is 0. NULL if either is NULL.
    Computed on instants, so the session zone does not matter.
    """
    return F.floor(F.unix_micros(_c(end)) / _MICROS_PER_HOUR) - F.floor(
        F.unix_micros(_c(start)) / _MICROS_PER_HOUR
    )


def days_between(
    start: Column | str, end: Column | str, settings: Settings = DEFAULTS
) -> Column:
    """Signed number of local midnights crossed from start to end (instants)."""
    return F.datediff(
        F.to_date(to_local(end, settings)), F.to_date(to_local(start, settings))
    ).cast("bigint")


def period_start(local_ts: Column | str, grain: str) -> Column:
    """First day of the week (Monday), month or quarter holding a local time."""
    if grain not in ("week", "month", "quarter"):
        raise ValueError(f"unknown period grain {grain!r}")
    return F.trunc(F.to_date(_c(local_ts)), grain)


def label_names(labels: Column | str) -> Column:
    """Label names in payload order; ``[]`` when labels are absent or null."""
    names = F.transform(_c(labels), lambda x: x["name"])
    return F.coalesce(names, F.array().cast("array<string>"))


def has_label(names: Column | str, label: str) -> Column:
    """Exact, case-sensitive membership; false (never NULL) without a match."""
    return F.coalesce(F.array_contains(_c(names), F.lit(label)), F.lit(False))


def size_bucket(total_changes: Column | str, settings: Settings = DEFAULTS) -> Column:
    """``small``, ``medium`` or ``large`` by changed lines; unknown size is large."""
    total = _c(total_changes)
    return (
        F.when(total <= settings.small_max_lines, F.lit("small"))
        .when(total <= settings.medium_max_lines, F.lit("medium"))
        .otherwise(F.lit("large"))
    )


def resolution_bucket(
    closed_at: Column | str,
    hours: Column | str,
    days: Column | str,
    settings: Settings = DEFAULTS,
) -> Column:
    """First matching bucket of an issue's time to close.

    No close time gives ``open``; up to 24 hours (negative too) ``within_24h``;
    then local day counts up to 7, 14 and 30; else ``over_30_days``.
    """
    d7, d14, d30 = settings.within_days
    h, d = _c(hours), _c(days)
    return (
        F.when(_c(closed_at).isNull(), F.lit("open"))
        .when(h <= settings.within_hours, F.lit("within_24h"))
        .when(d <= d7, F.lit(f"within_{d7}_days"))
        .when(d <= d14, F.lit(f"within_{d14}_days"))
        .when(d <= d30, F.lit(f"within_{d30}_days"))
        .otherwise(F.lit(f"over_{d30}_days"))
    )
