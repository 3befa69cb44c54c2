"""Dashboard queries for a selected scenario and segment."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcast.errors import MissingTableError
from arrcast.models.selection import filter_latest_cutoffs
from arrcast.serving import portfolio
from arrcast.sources.layouts import prefilter_by_keys
from arrcast.sources.warehouse import TableReader
from arrcast.vocabulary import ALL, CUSTOMER_KEY


def _filter_to_month(df: DataFrame, month: date | None) -> DataFrame:
    return df.filter(F.col("month") == (month or df.agg(F.max("month")).scalar()))


def _sort_by_month_desc(df: DataFrame) -> DataFrame:
    return df.orderBy("month", ascending=False)


@dataclass(frozen=True)
class Dashboard:
    """Small, sorted views across all companies, e.g. `Dashboard(warehouse.read, segment="smb").waterfall()`.

    If no month is given, a view defaults to the latest month in its table. For the forecast, that is
    the end of the reporting period, which may be later than all actuals. The watchlist scales with the
    number of customers, so an optional `latest_month` callback can find its latest month without a full scan.
    """

    table: TableReader
    scenario: str = "base"
    segment: str = ALL
    latest_month: Callable[[str], date | None] | None = None

    def _cells(self, table_name: str) -> DataFrame:
        return self.table(table_name).filter(F.col("scenario") == self.scenario)

    def _chosen(self, df: DataFrame, column: str = "segment") -> DataFrame:
        return df.filter(F.col(column) == self.segment)

    def months(self, table: str = "scenario_forecast") -> DataFrame:
        """Return the distinct months in a table, newest first."""
        return _sort_by_month_desc(self.table(table).select("month").distinct())

    def sample(self, table: str, num_rows: int = 100) -> DataFrame:
        """Return up to `num_rows` rows of a table as a preview."""
        return self.table(table).limit(num_rows)

    def kpis(self, month: date | None = None) -> DataFrame:
        """Return forecast and actual ARR, growth, confidence and coverage. The segment filter does not apply."""
        tables = ("executive_summary", "forecast_confidence", "forecast_coverage")
        return portfolio.portfolio_kpis(
            *(_filter_to_month(self._cells(name), month) for name in tables)
        ).drop("is_latest")

    def timeseries(
        self, months: int | None = None, until: date | None = None
    ) -> DataFrame:
        """Return forecast and actuals in chronological order, with forecast intervals if available."""
        try:
            forecast_df = self._cells("forecast_intervals")
        except MissingTableError:
            forecast_df = self._cells("scenario_forecast")
        series_df = self._chosen(
            portfolio.forecast_timeseries(
                forecast_df.filter(F.col("month") <= until) if until else forecast_df
            )
        )
        return (
            _sort_by_month_desc(series_df).limit(months) if months else series_df
        ).orderBy("month")

    def accuracy(self, months: int = portfolio.REVIEW_MONTHS) -> DataFrame:
        """Return the mean absolute and percentage errors over the latest months."""
        return portfolio.forecast_accuracy(self.timeseries(), months)

    def _waterfalls(self) -> DataFrame:
        waterfall_df = portfolio.portfolio_waterfall(
            self._cells("arr_waterfall"), self._cells("reconciliation_checks")
        )
        return self._chosen(waterfall_df).drop("is_recent")

    def waterfall(self, month: date | None = None) -> DataFrame:
        """Return a month's ARR waterfall, with retention and reconciliation status."""
        return _filter_to_month(self._waterfalls(), month)

    def recent_waterfalls(self, months: int = portfolio.RECENT_MONTHS) -> DataFrame:
        """Return waterfalls for the latest months with positive ARR, newest first."""
        return _sort_by_month_desc(
            self._waterfalls().filter("starting_arr > 0 OR ending_arr > 0")
        ).limit(months)

    def drivers(self, month: date | None = None) -> DataFrame:
        """Return a month's forecast drivers."""
        return self._chosen(
            portfolio.portfolio_drivers(
                _filter_to_month(self._cells("forecast_drivers"), month)
            )
        )

    def coverage_by_segment(self, month: date | None = None) -> DataFrame:
        """Return a month's coverage and concentration, by segment and overall."""
        return portfolio.portfolio_coverage(
            _filter_to_month(self._cells("forecast_coverage"), month)
        ).orderBy("segment")

    def coverage(self, month: date | None = None) -> DataFrame:
        """Return a month's coverage and concentration for the selected segment."""
        return self._chosen(self.coverage_by_segment(month))

    def churn_risks(
        self, month: date | None = None, count: int = portfolio.LISTED_RISKS
    ) -> DataFrame:
        """Return a month's top churn risks. Customer names are looked up by key to avoid a full table scan."""
        if month is None and self.latest_month:
            month = self.latest_month("churn_watchlist")
        watchlist_df = _filter_to_month(self.table("churn_watchlist"), month)
        keys_df = self._chosen(
            portfolio.listed_risks(watchlist_df, count), "segment_filter"
        ).select(*CUSTOMER_KEY)
        risks_df = portfolio.portfolio_churn_risks(
            watchlist_df,
            prefilter_by_keys(self.table("staged_customers"), keys_df),
            count,
        )
        return self._chosen(risks_df, "segment_filter").orderBy("position")

    def top_movers(
        self, month: date | None = None, count: int = portfolio.LISTED_MOVERS
    ) -> DataFrame:
        """Return a month's largest ARR changes."""
        movers_df = portfolio.portfolio_top_movers(
            _filter_to_month(self.table("top_arr_movers"), month), count
        )
        return self._chosen(movers_df, "segment_filter").orderBy("position")

    def drifted_months(self) -> DataFrame:
        """Return the months in which any forecast row has drifted since the last snapshot."""
        drift_df = self._chosen(
            portfolio.portfolio_drift(self._cells("forecast_drift"))
        )
        return drift_df.filter("drifted_cells > 0").orderBy("month")

    def model_selection(self) -> DataFrame:
        """Return each dataset's preferred model and the reason it was selected."""
        return self.table("model_selection").orderBy("dataset")

    def latest_backtest(self, dataset: str) -> DataFrame:
        """Return both models' backtest metrics at a dataset's latest cutoff, overall and by segment."""
        metrics_df = self.table("backtest_metrics").filter(F.col("dataset") == dataset)
        return filter_latest_cutoffs(metrics_df, 1).orderBy("model_name", "segment")

    def latest_calibration(self, dataset: str, model_name: str) -> DataFrame:
        """Return a model's calibration bins at its latest cutoff."""
        bins_df = self.table("calibration_bins").filter(
            (F.col("dataset") == dataset) & (F.col("model_name") == model_name)
        )
        return filter_latest_cutoffs(bins_df, 1).orderBy("bin_id")
