"""Runnable jobs: each takes (spark, folder) and returns a DataFrame.

`folder` holds the archive tables as `<name>.parquet`. Every job reads the
whole tables it needs and returns a lazy DataFrame (jobs with a history
scan checkpoint one intermediate table on the way).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourneycast.functions import edition_year, era_bin, stage_label
from tourneycast.functions import stage_ordinal as stage_ordinal_of
from tourneycast.operators import careers, mending, quality, ratings, rollups, squads
from tourneycast.operators import roster as rosters
from tourneycast.operators.scope import in_scope_editions, scope_rows
from tourneycast.plans import forecast as FC
from tourneycast.plans import panel as P
from tourneycast.plans import validation as V
from tourneycast.session import stored
from tourneycast.sources.tables import Feeds, open_feeds

HOLDOUT_YEAR = 2022


def _scoped_apps(feeds: Feeds) -> DataFrame:
    return scope_rows(feeds.appearances, feeds.tournaments, "appearance_id")


def _full_features(spark: SparkSession, folder: str, panel: DataFrame | None = None) -> DataFrame:
    return P.history_features(open_feeds(spark, folder), panel=panel)


def _panel_values(spark: SparkSession, folder: str) -> DataFrame:
    return P.panel_values(open_feeds(spark, folder))


# Scope and scalar views -------------------------------------------------------

def edition_scope(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope appearance rows, each appearance once, with the edition year."""
    return _scoped_apps(open_feeds(spark, folder))


def edition_year_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct tournament id of the three feeds with its parsed year."""
    feeds = open_feeds(spark, folder)
    ids = (feeds.appearances.select("tournament_id")
           .unionByName(feeds.goals.select("tournament_id"))
           .unionByName(feeds.kicks.select("tournament_id"))
           .filter(F.col("tournament_id").isNotNull())
           .distinct())
    year = edition_year("tournament_id")
    return ids.select("tournament_id", year.alias("year"), year.isNotNull().alias("parse_ok"))


def stage_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Stage ordinal and label of every in-scope appearance."""
    num = stage_ordinal_of("stage_name")
    return (_scoped_apps(open_feeds(spark, folder))
            .select("appearance_id", "stage_name", num.alias("stage_num"),
                    stage_label(num).alias("stage_label")))


def era_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring era of every in-scope edition."""
    t = open_feeds(spark, folder).tournaments
    return (t.join(in_scope_editions(t), "tournament_id", "left_semi")
            .select("tournament_id", "year", era_bin("year").alias("era")))


# Per-edition rollups ----------------------------------------------------------

def team_edition_totals(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.team_edition_totals(_scoped_apps(open_feeds(spark, folder)))


def opponent_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.opponent_scoring(_scoped_apps(open_feeds(spark, folder)))


def opponent_conceded_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.opponent_conceded_lookup(_scoped_apps(open_feeds(spark, folder)))


def schedule_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.schedule_difficulty(_scoped_apps(open_feeds(spark, folder)))


def goal_profile(spark: SparkSession, folder: str) -> DataFrame:
    feeds = open_feeds(spark, folder)
    return rollups.goal_profile(scope_rows(feeds.goals, feeds.tournaments, "goal_id"))


def shootout_stats(spark: SparkSession, folder: str) -> DataFrame:
    feeds = open_feeds(spark, folder)
    return rollups.shootout_stats(scope_rows(feeds.kicks, feeds.tournaments, "kick_id"))


def stage_reached(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.stage_reached(_scoped_apps(open_feeds(spark, folder)))


# History features -------------------------------------------------------------

def _history(spark: SparkSession, folder: str, kinds: set[str]) -> DataFrame:
    feeds = open_feeds(spark, folder)
    return P.with_history(P.feature_panel(*P.scoped_feeds(feeds)), P.history_specs(kinds))


def prior_means(spark: SparkSession, folder: str) -> DataFrame:
    """Expanding mean of each history measure over earlier editions."""
    cols = [f"hist_{c}" for c in P.HISTORY_COLUMNS] + ["hist_stage_avg"]
    return _history(spark, folder, {"mean"}).select(*P.KEY, "year", *cols)


def previous_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each history measure at the team's previous appearance."""
    cols = [F.col(f"last_{c}").cast("double").alias(f"last_{c}") for c in P.HISTORY_COLUMNS]
    return (_history(spark, folder, {"prev"})
            .select(*P.KEY, "year", *cols, F.col("last_stage_num").cast("int")))


def prior_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier editions per team row, with the debut flag."""
    n = F.col("hist_appearances").cast("int")
    return (_history(spark, folder, {"count"})
            .select(*P.KEY, "year", n.alias("hist_appearances"),
                    (n == 0).cast("int").alias("debut")))


def prior_best_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Best earlier stage ordinal per team row."""
    return (_history(spark, folder, {"max"})
            .select(*P.KEY, "year", F.col("hist_stage_best").cast("int")))


def prior_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Sample stddev of earlier goal totals; 0 below two earlier editions."""
    return (_history(spark, folder, {"stddev"})
            .select(*P.KEY, "year",
                    F.coalesce("hist_consistency", F.lit(0.0)).alias("hist_consistency")))


def history_features(spark: SparkSession, folder: str, panel: DataFrame | None = None) -> DataFrame:
    """The 32 training features per team and edition, with both targets."""
    return P.history_features_view(_full_features(spark, folder, panel))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features built from earlier editions only, shootouts included."""
    return P.history_features_view(P.point_in_time(open_feeds(spark, folder)))


def feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 features of every row packed into one ordered array."""
    full = _full_features(spark, folder)
    return full.select(*P.KEY, "year",
                       F.array(*[F.col(c).cast("double") for c in P.FEATURE_COLUMNS])
                       .alias("features"))


def temporal_split_summary(spark: SparkSession, folder: str,
                           holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Rows, teams and editions of the training and holdout splits."""
    full = _panel_values(spark, folder)
    split = (F.when(F.col("year") < holdout_year, F.lit("train"))
             .when(F.col("year") == holdout_year, F.lit("holdout")))
    sizes = (full.select(split.alias("split"), "team_id", "tournament_id")
             .filter(F.col("split").isNotNull())
             .groupBy("split")
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct("team_id").alias("teams"),
                  F.count_distinct("tournament_id").alias("editions")))
    names = spark.range(2).select(
        F.when(F.col("id") == 0, F.lit("train")).otherwise(F.lit("holdout")).alias("split"))
    return (names.join(sizes, "split", "left")
            .select("split",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "teams", "editions")],
                    F.lit(len(P.FEATURE_COLUMNS)).alias("features")))


def label_codec(spark: SparkSession, folder: str) -> DataFrame:
    """Observed stage labels, indexed in ascending code-point order."""
    from tourneycast.models.labels import label_index
    return label_index(_panel_values(spark, folder))


def balanced_weights(spark: SparkSession, folder: str,
                     holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Class-balancing weights of the stage labels in the training split."""
    from tourneycast.models.labels import class_weights
    train = _panel_values(spark, folder).filter(F.col("year") < holdout_year)
    return class_weights(train)


# Careers and the roster -------------------------------------------------------

def career_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return careers.career_snapshot(_panel_values(spark, folder))


def career_snapshot_by_code(spark: SparkSession, folder: str) -> DataFrame:
    feeds = open_feeds(spark, folder)
    return careers.career_snapshot_by_code(P.panel_values(feeds), feeds.teams)


def latest_values(spark: SparkSession, folder: str) -> DataFrame:
    return careers.latest_values(_panel_values(spark, folder))


def forecast_feature_rows(spark: SparkSession, folder: str, panel: DataFrame | None = None) -> DataFrame:
    feeds = open_feeds(spark, folder)
    full = P.panel_values(feeds, panel)
    return careers.forecast_rows(feeds.roster, careers.career_snapshot(full),
                                 careers.latest_values(full))


def template_align(spark: SparkSession, folder: str) -> DataFrame:
    feeds = open_feeds(spark, folder)
    by_code = careers.career_snapshot_by_code(P.panel_values(feeds), feeds.teams)
    return careers.template_align(feeds.roster, by_code)


def roster_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    return careers.roster_row_ids(open_feeds(spark, folder).roster)


def feature_shift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's values in training rows beside those in forecast rows, both built on one stored panel."""
    panel = P.stored_panel(open_feeds(spark, folder))
    return quality.feature_shift_report(history_features(spark, folder, panel), forecast_feature_rows(spark, folder, panel),
                                        P.FEATURE_COLUMNS)


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Attack and defence of every team, adjusted for the opponents it met."""
    return ratings.team_strength_ratings(_scoped_apps(open_feeds(spark, folder)))


def squad_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """How many scorers each team had per edition and what they had scored before."""
    feeds = open_feeds(spark, folder)
    return squads.squad_scoring_features(scope_rows(feeds.goals, feeds.tournaments, "goal_id"))


def roster_team_link(spark: SparkSession, folder: str) -> DataFrame:
    feeds = open_feeds(spark, folder)
    return rosters.roster_team_link(feeds.roster, feeds.teams)


# Quality checks and descriptive reports ---------------------------------------

def input_validation_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The validation report, written as a table to `out_dir` (a new run folder if unset) and read back."""
    feeds = open_feeds(spark, folder)
    report = quality.input_validation_report(feeds.appearances, feeds.goals, feeds.kicks,
                                             feeds.tournaments)
    path = f"{out_dir or FC.new_run_folder(spark)}/input_validation_report"
    report.write.mode("errorifexists").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def mirror_consistency(spark: SparkSession, folder: str) -> DataFrame:
    feeds = open_feeds(spark, folder)
    return quality.mirror_consistency(feeds.matches, feeds.appearances)


def goal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    feeds = open_feeds(spark, folder)
    return quality.goal_reconciliation(feeds.appearances, feeds.goals)


def mended_appearances(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The appearance feed corrected from the match records, written as a table that jobs can read in its place."""
    feeds = open_feeds(spark, folder)
    path = f"{out_dir or FC.new_run_folder(spark)}/team_appearances.parquet"
    mending.mended_appearances(feeds.appearances, feeds.matches, feeds.teams).write.parquet(path)
    return spark.read.parquet(path)


def team_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.team_name_history(open_feeds(spark, folder).appearances)


def team_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.team_code_conflicts(open_feeds(spark, folder).teams)


def edition_stage_distribution(spark: SparkSession, folder: str) -> DataFrame:
    feeds = open_feeds(spark, folder)
    t = feeds.tournaments
    editions = (t.join(in_scope_editions(t), "tournament_id", "left_semi")
                .select("tournament_id", edition_year("tournament_id").alias("year")))
    return quality.edition_stage_distribution(rollups.stage_reached(_scoped_apps(feeds)),
                                              editions)


def era_scoring_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.era_scoring_summary(_scoped_apps(open_feeds(spark, folder)))


# Models -------------------------------------------------------------------------

def _input_key(spark: SparkSession, folder: str) -> tuple:
    """Identifies one state of the input tables: path, bytes, files, change time.

    Read through the Hadoop file system of the path, so it works for local
    folders and cluster storage alike.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stats = []
    for t in ("tournaments", "team_appearances", "goals", "penalty_kicks", "forecast_roster"):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{t}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            stats.append((t, None, None, None))
            continue
        summary = fs.getContentSummary(path)
        stats.append((t, int(summary.getLength()), int(summary.getFileCount()),
                      int(fs.getFileStatus(path).getModificationTime())))
    return (folder.rstrip("/"), tuple(stats))


def _model_rows(feeds: Feeds) -> DataFrame:
    """The feature rows, stored once: labels, class weights, training and scoring each read them.

    The distinct appearances are stored before, since four blocks of the panel read them.
    """
    apps, goals, kicks = P.scoped_feeds(feeds)
    return stored(P.feature_rows(P.feature_panel(stored(apps), goals, kicks)))


def _regressor_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return V.regressor_predictions(_model_rows(open_feeds(spark, folder)), name, _input_key(spark, folder))
    job.__name__ = name
    job.__doc__ = f"Fit {name} on editions before {HOLDOUT_YEAR}; predictions for the holdout."
    return job


def _classifier_job(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return V.classifier_predictions(_model_rows(open_feeds(spark, folder)), name, _input_key(spark, folder))
    job.__name__ = name
    job.__doc__ = f"Fit {name} on editions before {HOLDOUT_YEAR}; class probabilities for the holdout."
    return job


gbt_sampled_regressor = _regressor_job("gbt_sampled_regressor")
gbt_leaf_regressor = _regressor_job("gbt_leaf_regressor")
gbt_regressor = _regressor_job("gbt_regressor")
ridge_regressor = _regressor_job("ridge_regressor")
gbt_sampled_classifier = _classifier_job("gbt_sampled_classifier")
gbt_balanced_classifier = _classifier_job("gbt_balanced_classifier")
gbt_binned_classifier = _classifier_job("gbt_binned_classifier")
forest_classifier = _classifier_job("forest_classifier")


def goals_ensemble_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The four goal regressors and their blend on the holdout rows."""
    return V.goals_validation(_model_rows(open_feeds(spark, folder)), _input_key(spark, folder))


def stage_ensemble_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The soft vote of the four stage classifiers on the holdout rows."""
    return V.stage_validation(_model_rows(open_feeds(spark, folder)), _input_key(spark, folder))


def holdout_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Member, blend, vote and composite accuracy on the holdout edition year."""
    return V.holdout_report(spark, _model_rows(open_feeds(spark, folder)), _input_key(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The goal regressors and their blend beside predicting the training mean."""
    return V.validation_summary(spark, _model_rows(open_feeds(spark, folder)), _input_key(spark, folder))


def refit_full(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain all eight members on every feature row; size and in-sample accuracy of each."""
    full = _model_rows(open_feeds(spark, folder))
    return FC.refit_summary(spark, FC.refit_all(full, _input_key(spark, folder)), full)


def tournament_forecast(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Goals and stage for every roster entry; also writes the forecast CSV."""
    return FC.tournament_forecast(spark, open_feeds(spark, folder), _input_key(spark, folder), out_dir)


def forecast_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted goals of the roster, with team names, most goals first."""
    feeds = open_feeds(spark, folder)
    return FC.forecast_ranking(FC.goal_forecast(_model_rows(feeds), feeds.roster, _input_key(spark, folder)))


def goal_forecast_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted goals per roster entry, matched to history by team code, so renamed teams keep theirs."""
    feeds = open_feeds(spark, folder)
    return FC.goal_forecast_by_code(_model_rows(feeds), feeds.roster, feeds.teams, _input_key(spark, folder))


def forecast_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole run: panel table, holdout report, refit and forecast CSV."""
    return FC.forecast_run(spark, open_feeds(spark, folder), _input_key(spark, folder), out_dir)
