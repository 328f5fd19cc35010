"""Joining events with what follows them within a limited time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _slot(time: Column, seconds: int) -> Column:
    """The number of the stretch of ``seconds`` seconds that a time falls into, by its clock reading."""
    in_day = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.floor((F.unix_date(F.to_date(time)).cast("long") * 86400 + in_day) / F.lit(seconds))


def summarise_answers(
    events: DataFrame, answers: DataFrame, on: list[str], asked_at: str, answered_at: str, seconds: int, *aggregates: Column
) -> DataFrame:
    """Each event with ``aggregates`` over its answers; an event without any has aggregates over no rows.

    An answer has equal ``on`` columns and lies in the ``seconds`` after the
    event, both ends included; a NULL key or time matches nothing. Both times
    are timestamps without zone, so the session's zone plays no part. Events
    must be distinct; apart from ``on``, both tables need different column names.

    Time is cut into slots as long as the window. An answer is in its event's
    slot or the next one, so the join runs on key and slot: a key with any
    number of events is spread over its slots and never meets itself whole.
    """
    slot = _slot(F.col(asked_at), seconds)
    asked = events.withColumn("_slot", F.explode(F.array(slot, slot + 1)))
    given = answers.withColumn("_slot", _slot(F.col(answered_at), seconds)).alias("given")
    asked = asked.alias("asked")
    met = F.col(answered_at).between(F.col(asked_at), F.col(asked_at) + F.make_dt_interval(secs=F.lit(seconds)))
    for c in (*on, "_slot"):
        met &= F.col(f"asked.{c}") == F.col(f"given.{c}")
    joined = asked.join(given, met, "left")
    return joined.groupBy(*(F.col(f"asked.{c}").alias(c) for c in events.columns)).agg(*aggregates)
