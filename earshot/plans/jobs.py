"""Ready-to-run jobs: each takes a SparkSession and a folder of tables.

A job reads the tables it needs from `root` (a folder holding
`plays.parquet`, `uploads.parquet`, `archive_members.parquet` and
`history_files.parquet`), runs one operator per listener and returns the
result DataFrame. Jobs that must write (imports, repairs, exports) write under
the cluster's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.workspace import run_folder
from earshot.operators import archives, discoveries, ingest, names, profiles, reports, review, stats, trends, validation
from earshot.plans import onboarding, podcasts
from earshot.streaming import incremental, rollups
from earshot.sources import tables

# Default month range of the range reports.
DEFAULT_START_MONTH = "2019-03"
DEFAULT_END_MONTH = "2021-08"
# Where the first of two imports into one store ends.
DEFAULT_FIRST_UNTIL = "2026-11-15 00:00:00"


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return tables.plays(spark, root)


def overall_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: total plays, milliseconds, minutes and hours."""
    return stats.overall_stats(_plays(spark, root))


def monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and `YYYY-MM`: plays and whole minutes."""
    return stats.monthly_stats(_plays(spark, root))


def yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and year text: plays and whole minutes."""
    return stats.yearly_stats(_plays(spark, root))


def hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and UTC hour (null for unparsable text): plays and whole minutes."""
    return stats.hourly_stats(_plays(spark, root))


def unique_artists(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: exact count of distinct artist names."""
    return stats.unique_artists(_plays(spark, root))


def unique_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: exact count of distinct tracks among plays with a name."""
    return stats.unique_tracks(_plays(spark, root))


def approx_unique_artists(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: sketch-based count of distinct artist names."""
    return stats.approx_unique_artists(_plays(spark, root))


def approx_unique_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: sketch-based count of distinct tracks."""
    return stats.approx_unique_tracks(_plays(spark, root))


def date_range(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: least and greatest timestamp text."""
    return stats.date_range(_plays(spark, root))


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per listener: the `k` artists with the most whole minutes."""
    return stats.top_artists(_plays(spark, root), k)


def top_tracks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per listener: the `k` (track, artist) pairs with the most whole minutes."""
    return stats.top_tracks(_plays(spark, root), k)


def peak_month(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: the month with the most whole minutes."""
    return stats.peak_month(_plays(spark, root))


def peak_year(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: the year with the most whole minutes."""
    return stats.peak_year(_plays(spark, root))


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: the UTC hour with the most whole minutes."""
    return stats.peak_hour(_plays(spark, root))


def play_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per stored play: year, month, month of year, UTC hour and daypart."""
    return stats.play_calendar(_plays(spark, root))


def store_state(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: stored rows and the latest stored timestamp."""
    return stats.store_state(_plays(spark, root))


def range_overall_stats(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                        end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener: totals within an inclusive month range."""
    return stats.range_overall_stats(_plays(spark, root), start_month, end_month)


def range_unique_artists(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                         end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener: distinct artist names within a month range."""
    return stats.range_unique_artists(_plays(spark, root), start_month, end_month)


def range_unique_tracks(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                        end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener: distinct tracks within a month range."""
    return stats.range_unique_tracks(_plays(spark, root), start_month, end_month)


def range_monthly_stats(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                        end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener and `YYYY-MM`: plays and whole minutes within a month range."""
    return stats.range_monthly_stats(_plays(spark, root), start_month, end_month)


def range_yearly_stats(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                       end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener and year text: plays and whole minutes within a month range."""
    return stats.range_yearly_stats(_plays(spark, root), start_month, end_month)


def range_hourly_stats(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                       end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener and UTC hour: plays and whole minutes within a month range."""
    return stats.range_hourly_stats(_plays(spark, root), start_month, end_month)


def range_top_artists(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                      end_month: str | None = DEFAULT_END_MONTH, k: int = 10) -> DataFrame:
    """Per listener: the `k` artists with the most whole minutes within a month range."""
    return stats.range_top_artists(_plays(spark, root), start_month, end_month, k)


def range_top_tracks(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                     end_month: str | None = DEFAULT_END_MONTH, k: int = 10) -> DataFrame:
    """Per listener: the `k` (track, artist) pairs with the most whole minutes within a month range."""
    return stats.range_top_tracks(_plays(spark, root), start_month, end_month, k)


def range_date_range(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                     end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener: first and last timestamp text within a month range."""
    return stats.range_date_range(_plays(spark, root), start_month, end_month)


def range_peak_month(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                     end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener: the month with the most whole minutes within a month range."""
    return stats.range_peak_month(_plays(spark, root), start_month, end_month)


# Time-of-day profiles.

def daypart_shares(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and daypart: exact minutes and unrounded share."""
    return profiles.daypart_shares(_plays(spark, root))


def listening_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: the all-time time-of-day profile."""
    return profiles.listening_profile(_plays(spark, root))


def range_profile(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                  end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener: the profile within a month range, from whole minutes per hour."""
    return profiles.range_profile(_plays(spark, root), start_month, end_month)


# Multi-year trend.

def year_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and year: baseline, partial, kept, low-signal and stable flags."""
    return trends.year_quality(_plays(spark, root))


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and year: change in minutes and percent from the previous year."""
    return trends.year_over_year(_plays(spark, root))


def trend_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: peak and lowest kept year."""
    return trends.trend_extremes(_plays(spark, root))


def trend_segments(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: growth, decline and recovery spans."""
    return trends.trend_segments(_plays(spark, root))


def trend_direction(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: increasing, decreasing, stable or volatile."""
    return trends.trend_direction(_plays(spark, root))


def platform_switch(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: possible platform switch flag and data confidence."""
    return trends.platform_switch(_plays(spark, root))


def trend_insights(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: the ordered trend sentences."""
    return trends.trend_insights(_plays(spark, root))


def trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: the complete multi-year trend record."""
    return trends.trend_report(_plays(spark, root))


# Year in review.

def review_years(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: eligible review years with totals and the default year."""
    return review.review_years(_plays(spark, root))


def review_top_artists(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and eligible year: the five artists with the most minutes."""
    return review.review_top_artists(_plays(spark, root))


def review_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and eligible year: the five tracks with the most minutes."""
    return review.review_top_tracks(_plays(spark, root))


def review_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and eligible year: peak month and peak hour."""
    return review.review_peaks(_plays(spark, root))


def review_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and eligible year: daypart shares and primary daypart."""
    return review.review_profile(_plays(spark, root))


def year_in_review(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Per listener: the review record of `year`, or of the latest eligible year."""
    return review.year_in_review(_plays(spark, root), year=year)


# Dashboard reports.

def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: the dashboard summary."""
    return reports.dashboard_summary(_plays(spark, root))


def stats_report(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: totals, profile, top 10 artists and tracks, series and peaks."""
    return reports.stats_report(_plays(spark, root))


def range_dashboard(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                    end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener: the dashboard within a month range with series and top 25 rankings."""
    return reports.range_dashboard(_plays(spark, root), start_month, end_month)


def insight_cards(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: up to five narrative dashboard cards."""
    return reports.insight_cards(reports.dashboard_summary(_plays(spark, root)))


def history_headline(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: the one-sentence headline of their history."""
    return reports.history_headline(reports.dashboard_summary(_plays(spark, root)))


# Uploaded archives and their validation.

def _archive_tables(spark: SparkSession, root: str):
    return tables.uploads(spark, root), tables.archive_members(spark, root), tables.history_files(spark, root)


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: its JSON history files in import order."""
    up, mem, _ = _archive_tables(spark, root)
    return archives.manifest(up, mem)


def zip_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per ZIP upload: accept, or the first safety rule it fails."""
    up, mem, hf = _archive_tables(spark, root)
    return archives.zip_audit(up, mem, hf)


def detect_export_type(spark: SparkSession, root: str) -> DataFrame:
    """Per upload with files: account-export markers and the export type."""
    up, mem, _ = _archive_tables(spark, root)
    return archives.detect_export_type(archives.manifest(up, mem))


def _validation(spark: SparkSession, root: str, as_of: str = validation.DEFAULT_AS_OF) -> validation.Validation:
    up, mem, hf = _archive_tables(spark, root)
    return validation.Validation(up, mem, hf, _plays(spark, root), as_of)


def validation_sample(spark: SparkSession, root: str) -> DataFrame:
    """Files and entries each upload's validation inspects."""
    return _validation(spark, root).sample()


def archive_issues(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: validation issues in report order."""
    return _validation(spark, root).issues()


def archive_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: sampled entries, URI coverage and expected-key match."""
    return _validation(spark, root).completeness()


def archive_timespan(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: earliest and latest parsable timestamp in the sample."""
    return _validation(spark, root).timespan()


def recommend_mode(spark: SparkSession, root: str, as_of: str = validation.DEFAULT_AS_OF) -> DataFrame:
    """Per upload: backfill or top-up recommendation with its reason."""
    return _validation(spark, root, as_of).recommendation()


def validate_archive(spark: SparkSession, root: str, as_of: str = validation.DEFAULT_AS_OF,
                     generated_at: str = onboarding.DEFAULT_GENERATED_AT) -> DataFrame:
    """Per upload: the full validation report, also exported as JSON documents."""
    return onboarding.validate_and_export(spark, _validation(spark, root, as_of), generated_at)


# Reading and importing history files.

def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every valid JSON array body."""
    return ingest.read_history(tables.history_files(spark, root))


def read_zip_history(spark: SparkSession, root: str) -> DataFrame:
    """Elements of the JSON members of accepted ZIP uploads."""
    up, mem, hf = _archive_tables(spark, root)
    return ingest.read_zip_history(up, mem, hf)


def normalize_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every history entry with a track URI as a cleaned, fingerprinted store row."""
    return ingest.normalize_plays(tables.uploads(spark, root), tables.history_files(spark, root))


def dedupe_plays(spark: SparkSession, root: str) -> DataFrame:
    """The first cleaned entry per listener and fingerprint across all uploads."""
    return ingest.dedupe_plays(tables.uploads(spark, root), tables.history_files(spark, root))


def import_history(spark: SparkSession, root: str) -> DataFrame:
    """Import every directory upload into a store over the plays table; per-file counts."""
    return onboarding.import_directories(spark, root)


def import_archive(spark: SparkSession, root: str) -> DataFrame:
    """Gate and import every upload; one report row per upload."""
    return onboarding.import_all(spark, root).uploads


def import_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Import all uploads; the files and entries that the accepted ones hold beside plays, with the reason."""
    return onboarding.import_all(spark, root).rejects


def reconcile_store(spark: SparkSession, root: str) -> DataFrame:
    """Per listener: stored plays against those in their uploads, without importing any."""
    return onboarding.reconcile(spark, root)


def resume_import(spark: SparkSession, root: str) -> DataFrame:
    """Import all accepted uploads in resumable steps; the whole store afterwards."""
    return onboarding.resumable_import(spark, root)


def import_into_store(spark: SparkSession, root: str, first_until: str = DEFAULT_FIRST_UNTIL) -> DataFrame:
    """Import early uploads, then all of them, into one store; one row per run and upload."""
    return onboarding.import_into_store(spark, root, first_until)


def compact_store(spark: SparkSession, root: str) -> DataFrame:
    """Merge the batches that monthly imports left in a store; the whole store afterwards."""
    return onboarding.compacted_store(spark, root)


def dashboards_after_import(spark: SparkSession, root: str) -> DataFrame:
    """Import all uploads, then every listener's dashboard from the sums that the store keeps."""
    return onboarding.summarized_import(spark, root).dashboards()


def sketched_range_uniques(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                           end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Import all uploads, then about how many artists and tracks each listener played in a month range."""
    return onboarding.summarized_import(spark, root).unique_names(start_month, end_month)


def import_report_export(spark: SparkSession, root: str, generated_at: str = onboarding.DEFAULT_GENERATED_AT) -> DataFrame:
    """Import all uploads and write each one's report as a JSON document; the documents."""
    return onboarding.export_import_reports(spark, root, generated_at)


def year_review_export(spark: SparkSession, root: str, year: int = 2021,
                       generated_at: str = onboarding.DEFAULT_GENERATED_AT) -> DataFrame:
    """Write each listener's review of `year` as a JSON document; the documents."""
    return onboarding.export_year_reviews(spark, _plays(spark, root), year, generated_at)


def api_snapshot(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                 end_month: str | None = DEFAULT_END_MONTH, generated_at: str = onboarding.DEFAULT_GENERATED_AT) -> DataFrame:
    """Write what each statistics route answers for the whole store as one history; the documents."""
    return onboarding.export_routes(spark, _plays(spark, root), start_month, end_month, generated_at)


def range_narrative(spark: SparkSession, root: str, start_month: str | None = DEFAULT_START_MONTH,
                    end_month: str | None = DEFAULT_END_MONTH) -> DataFrame:
    """Per listener: headline and insight cards of a month range."""
    return reports.range_narrative(_plays(spark, root), start_month, end_month)


def onboard_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Validate every upload, then import those not blocked; one record per upload."""
    return onboarding.onboard(spark, root)


def refresh_touched_reports(spark: SparkSession, root: str) -> DataFrame:
    """Import all uploads, then recompute dashboards only for listeners that gained plays."""
    return onboarding.refresh_touched(spark, root)


def repair_store_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the store keeping the earliest row per listener and fingerprint."""
    return onboarding.repair_store(spark, root)


def export_report(spark: SparkSession, root: str, generated_at: str = onboarding.DEFAULT_GENERATED_AT) -> DataFrame:
    """Write each listener's dashboard summary as a JSON document; the documents."""
    return onboarding.export_summaries(spark, _plays(spark, root), generated_at)


def all_year_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Year-in-review records for every eligible year, written partitioned by year."""
    return onboarding.write_all_year_reviews(spark, _plays(spark, root))


def yearly_discoveries(spark: SparkSession, root: str) -> DataFrame:
    """Per listener and year: the artists heard for the first time, their minutes and the favourite."""
    return discoveries.yearly_discoveries(_plays(spark, root))


def unify_names(spark: SparkSession, root: str) -> DataFrame:
    """Write the plays with one spelling per artist and missing names filled; each play's names."""
    folder = run_folder(spark, "unify-names")
    names.unify_names(_plays(spark, root)).write.parquet(tables.table_path(folder, "plays"))
    return _plays(spark, folder).select("play_id", *names.NAMES)


def import_podcasts(spark: SparkSession, root: str) -> DataFrame:
    """Import the podcast plays of all accepted uploads into a table of their own; that table."""
    return podcasts.import_podcasts(spark, root)


# Streams.

def incremental_import_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream history files into a store; the plays the stream added."""
    work = work or run_folder(spark, "import-stream")
    store = onboarding.new_store(spark, root, work)
    return incremental.incremental_import(
        spark, tables.uploads(spark, root), tables.archive_members(spark, root),
        tables.table_path(root, "history_files"), store, work)


def stream_listener_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the store; per-listener totals over distinct fingerprints."""
    work = work or run_folder(spark, "listener-totals")
    return rollups.listener_totals_stream(spark, tables.table_path(root, "plays"), work)


def stream_monthly_rollup(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the store; per-listener monthly plays and minutes over distinct fingerprints."""
    work = work or run_folder(spark, "monthly-rollup")
    return rollups.monthly_rollup_stream(spark, tables.table_path(root, "plays"), work)
