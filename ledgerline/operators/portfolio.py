"""Value of users' holdings at closing prices: day by day, and at risk on the next day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import wide
from ledgerline.functions.decimals import NOTIONAL, NOTIONAL_SUM, PRICE, QUANTITY_SUM, exact_product
from ledgerline.operators.activity import instrument_daily_returns

#: One scenario in so many may lose more than the value at risk: 5 percent.
EXCEEDED_ONCE_IN = 20
#: Numbers of rows and days that are added up at once.
MOST_ROWS, MOST_CELLS = 4096, 500_000


def holding_changes(filled: DataFrame) -> DataFrame:
    """What each user holds of an instrument from each day with trades on, until the day before ``until``.

    ``held`` is the quantity bought minus sold so far, ``cash`` the notional sold minus bought on that day. Trades are summed per
    day before the running sums, so a user and instrument have at most a row for each day.
    """
    sign = F.when(F.col("trade_type") == "buy", 1).otherwise(-1)
    daily = (
        filled.where(F.col("trade_type").isin("buy", "sell") & F.col("user_id").isNotNull() & F.col("instrument_id").isNotNull()
                     & F.col("traded_at").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull())
        .groupBy("user_id", "instrument_id", F.col("traded_at").cast("date").alias("day"))
        .agg(F.sum(F.col("quantity") * sign).cast(QUANTITY_SUM).alias("quantity"),
             F.sum(F.when(F.col("trade_type") == "sell", F.col("notional_value")).otherwise(-F.col("notional_value"))).cast(NOTIONAL_SUM).alias("notional"))
    )
    by_day = Window.partitionBy("user_id", "instrument_id").orderBy("day")
    # All later steps are per user, so the rows are dealt by user once.
    return daily.repartition("user_id").select(
        "user_id", "instrument_id", "day", F.lead("day").over(by_day).alias("until"),
        F.sum("quantity").over(by_day).cast(QUANTITY_SUM).alias("held"), F.col("notional").alias("cash"))


def valuation_days(ohlc: DataFrame) -> list[dt.date]:
    """The days with a closing price of any instrument; the driver holds a date for each."""
    return [row[0] for row in ohlc.select("trade_date").distinct().orderBy("trade_date").collect()]


def place_of(day: str, dates: list[dt.date]) -> Column:
    """Place of a day in the list of valuation days, from 0."""
    return (F.array_position(F.array(*map(F.lit, dates)).cast("array<date>"), F.col(day)) - 1).cast("int")


def day_lists(rows: DataFrame, dates: list[dt.date], value: Column, after: Column) -> DataFrame:
    """One row per instrument with a number for each valuation day.

    That is ``value`` on days with a row (instrument_id, trade_date), ``after`` on the days until the next one, and 0
    before the first.
    """
    by_day = Window.partitionBy("instrument_id").orderBy("place")
    spans = rows.select("instrument_id", place_of("trade_date", dates).alias("place"), value.alias("value"), after.alias("after")).select(
        "instrument_id", "place", "value", "after", (F.lead("place", 1, len(dates)).over(by_day) - F.col("place") - 1).alias("more"))
    lists = spans.groupBy("instrument_id").agg(F.sort_array(F.collect_list(F.struct("place", "value", "after", "more"))).alias("spans"))
    zero = F.lit(0).cast(rows.select(value).schema[0].dataType)
    filled = F.flatten(F.transform("spans", lambda span: F.concat(F.array(span["value"]), F.array_repeat(span["after"], span["more"]))))
    return lists.select("instrument_id", F.concat(F.array_repeat(zero, F.col("spans")[0]["place"]), filled).alias("by_day"))


def summed_by_user(batches: Iterator[pa.RecordBatch], days: int, sums: Callable[[pa.RecordBatch, np.ndarray], np.ndarray]
                   ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The first row and the sums of every user, for rows that are in order of users.

    ``sums`` adds up some rows, given the place of each one's user among theirs. Only the sums of a user whose rows go
    on are kept, never the rows, so it does not matter how many a user has.
    """
    row = so_far = None
    for batch in batches:
        most = max(1, min(MOST_ROWS, MOST_CELLS // max(days, 1)))
        for part in (batch.slice(at, most) for at in range(0, batch.num_rows, most)):
            users = part["user_id"].to_numpy(zero_copy_only=False)
            new = np.append(True, users[1:] != users[:-1])
            rows, found = part.take(pa.array(np.flatnonzero(new))), sums(part, np.cumsum(new) - 1)
            if row is not None:
                if row["user_id"][0] == rows["user_id"][0]:
                    found[0] += so_far[0]
                else:
                    yield row, so_far
            if len(found) > 1:
                yield rows.slice(0, len(found) - 1), found[:-1]
            row, so_far = rows.slice(len(found) - 1), found[-1:].copy()
    if row is not None:
        yield row, so_far


def portfolio_value_daily(filled: DataFrame, ohlc: DataFrame) -> DataFrame:
    """Per user and valuation day since the user's first trade: open positions, their value, and the profit so far.

    ``ohlc`` holds the daily prices of the same trades. A holding counts from the day of its trade until it changes.
    Every task gets the closing prices, 8 bytes for each instrument and day, and adds up whole users, so what is
    shuffled grows with trades, not with users and days.
    """
    dates = valuation_days(ohlc)
    days = len(dates)

    def sums(part: pa.RecordBatch, owner: np.ndarray) -> np.ndarray:
        """For each user: digits of the value by day, digits of the cash by day, changes of open positions, changes."""
        found = np.zeros((owner[-1] + 1, 2 * wide.DIGITS + 2, days), dtype=np.int64)
        start, until = part["start"].to_numpy(), part["until"].to_numpy()
        held, row = wide.digits(part["held"]), np.repeat(np.arange(len(start)), until - start)
        place = np.arange(len(row)) - np.repeat(np.cumsum(until - start) - until, until - start)
        for digit, products in wide.products(held, row, part["prices"].flatten().to_numpy()):
            np.add.at(found.reshape(-1), (owner[row] * found.shape[1] + digit) * days + place, products)
        for digit, cash in enumerate(wide.digits(part["cash"]), wide.DIGITS):
            np.add.at(found, (owner, digit, start), cash)
        is_open, ends = np.any(held, axis=0).astype(np.int64), until < days
        np.add.at(found, (owner, -2, start), is_open)
        np.add.at(found, (owner[ends], -2, until[ends]), -is_open[ends])
        np.add.at(found, (owner, -1, start), 1)
        for at in (0, wide.DIGITS):
            wide.carry(found[:, at:at + wide.DIGITS])
        return found

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, found in summed_by_user(batches, days, sums):
            user, place = np.nonzero(np.cumsum(found[:, -1], axis=1))
            value, cash = found[:, :wide.DIGITS], np.cumsum(found[:, wide.DIGITS:-2], axis=2)
            yield pa.RecordBatch.from_arrays(
                [users["user_id"].take(pa.array(user)), pa.array(dates, pa.date32()).take(pa.array(place)),
                 pa.array(np.cumsum(found[:, -2], axis=1)[user, place]),
                 *(wide.decimals(amount.transpose(1, 0, 2)[:, user, place], 38, 16) for amount in (value, value + cash))],
                names=["user_id", "valuation_date", "open_positions", "market_value", "total_pnl"])

    prices = day_lists(ohlc, dates, *[(F.col("close_price").cast(PRICE) * 100_000_000).cast("bigint")] * 2)
    until = F.coalesce(place_of("until", dates), F.lit(days))
    changes = holding_changes(filled).join(F.broadcast(prices), "instrument_id").sortWithinPartitions("user_id", "instrument_id", "day")
    placed = changes.select("user_id", place_of("day", dates).alias("start"), until.alias("until"), "held", "cash", "by_day").select(
        "user_id", "start", "until", "held", "cash", F.slice("by_day", F.col("start") + 1, F.col("until") - F.col("start")).alias("prices"))
    return placed.mapInArrow(valued, f"user_id string, valuation_date date, open_positions bigint, market_value {NOTIONAL_SUM}, total_pnl {NOTIONAL_SUM}")


def user_value_at_risk(filled: DataFrame, ohlc: DataFrame) -> DataFrame:
    """Per user with open positions: their exposure, and what a day like one of the past would cost.

    Every valuation day but the first is a scenario: its returns apply to today's holdings, and instruments without a
    return that day keep their price. value_at_risk is the smallest loss that at most 5 percent of the scenarios exceed;
    losses are never below 0. Every task gets the returns, 8 bytes for each instrument and day, and adds up many users
    at once.
    """
    dates = valuation_days(ohlc)
    days = len(dates)

    def gains(part: pa.RecordBatch, owner: np.ndarray) -> np.ndarray:
        moves = part["by_day"].flatten().to_numpy().reshape(-1, days) * part["value"].to_numpy()[:, None]
        return np.add.reduceat(moves, np.flatnonzero(np.diff(owner, prepend=-1)), axis=0)

    def at_risk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for users, found in summed_by_user(batches, days, gains):
            losses = np.sort(np.maximum(-found[:, 1:], 0), axis=1)[:, ::-1] if days > 1 else np.zeros((len(found), 1))
            yield pa.RecordBatch.from_arrays(
                [users["user_id"], users["positions"], users["exposure"],
                 pa.array(losses[:, (days - 1) // EXCEEDED_ONCE_IN] + 0.0), pa.array(losses[:, 0] + 0.0)],
                names=["user_id", "positions", "exposure", "value_at_risk", "worst_loss"])

    high, low = exact_product("held", "price")
    value = (F.coalesce(high, F.lit(0)).cast(NOTIONAL) + F.coalesce(low, F.lit(0)).cast(NOTIONAL)).cast(NOTIONAL_SUM)
    prices = ohlc.groupBy("instrument_id").agg(F.max_by("close_price", "trade_date").alias("price"))
    returns = day_lists(instrument_daily_returns(ohlc), dates, F.coalesce("daily_return", F.lit(0.0)), F.lit(0.0))
    no_returns = F.array_repeat(F.lit(0.0), days)
    held = holding_changes(filled).where("until IS NULL AND held != 0").select("user_id", "instrument_id", "held")
    of_user = Window.partitionBy("user_id")
    valued = held.join(F.broadcast(prices), "instrument_id", "left").withColumn("value", value).select(
        "user_id", "instrument_id", F.col("value").cast("double").alias("value"), F.count("*").over(of_user).alias("positions"),
        F.sum(F.abs("value")).over(of_user).cast(NOTIONAL_SUM).alias("exposure"))
    scenarios = valued.join(F.broadcast(returns), "instrument_id", "left").sortWithinPartitions("user_id", "instrument_id").select(
        "user_id", "positions", "exposure", "value", F.coalesce("by_day", no_returns).alias("by_day"))
    return scenarios.mapInArrow(at_risk, f"user_id string, positions bigint, exposure {NOTIONAL_SUM}, value_at_risk double, worst_loss double")
