"""Returns measured against the fund of each security's own sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import excess_return
from marketpanel.operators.clean import bronze_prices
from marketpanel.operators.returns import forward_return, join_small, with_filled
from marketpanel.schemas import HORIZON, INGEST_END, INGEST_START
from marketpanel.sources.responses import in_range, normalize_bars, response_bars


def fund_forward_returns(responses: DataFrame, periods: int = HORIZON, start: str = INGEST_START,
                         end: str = INGEST_END) -> DataFrame:
    """``fund_ticker, date, fund_fwd_ret``: each fund's forward return on its own calendar, from cleaned bars."""
    bars = bronze_prices(normalize_bars(response_bars(responses).filter(in_range(start, end))))
    filled = with_filled(bars.select("ticker", "date", "adj_close"))
    return filled.select(F.col("ticker").alias("fund_ticker"), "date", forward_return("_filled", periods).alias("fund_fwd_ret"))


def sector_alpha(labels: DataFrame, members: DataFrame, fund_returns: DataFrame) -> DataFrame:
    """Forward return of every label row less that of the security's sector fund on the same date.

    ``sector_alpha`` is NULL where the security has no fund, the fund has no bar on
    that date (it may have been listed later), or either return is not known yet.
    """
    known = members.select("ticker", "sector", "fund_ticker")
    placed = join_small(labels.select("date", "ticker", "stock_fwd_ret"), known, "ticker")
    measured = join_small(placed, fund_returns, ["fund_ticker", "date"])
    return measured.select("date", "ticker", "sector", "fund_ticker", "stock_fwd_ret", "fund_fwd_ret",
                           excess_return(F.col("stock_fwd_ret"), F.col("fund_fwd_ret")).alias("sector_alpha"))
