"""Forecasts of player scoring, home wins and article popularity.

Each uses a regularised MLlib linear model trained only on historical data. If the training set is empty, or all
training games have the same outcome, a simple baseline is used instead so that every row gets a prediction.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.dates import season_name, season_of, season_start_year
from courtside.functions.text import as_phrase
from courtside.operators.games import get_game_results, explode_game_sides
from courtside.operators.joins import broadcast_if_small
from courtside.operators.news import TEXT_FIELDS
from courtside.operators.seasons import get_scoring_stats
from courtside.schemas import SIDES
from courtside.session import materialize, materialize_with_metrics
from courtside.settings import LAST_YEAR

# Shrinkage prior: small-sample means are smoothed as if this many average games had also been played.
_PRIOR_GAMES = 10


def forecast_next_season_ppg(
    seasons: DataFrame, last_year: int = LAST_YEAR
) -> DataFrame:
    """Forecast next season's points per game for everyone who played in the ``last_year`` season.

    Features are derived from the last two seasons, the career average to date and career length.
    The returned ``actual_ppg`` is for evaluation only and does not leak into the forecast.
    """
    career_window = Window.partitionBy("player_id").orderBy("season")
    ppg = F.col("ppg")
    year = season_start_year(F.col("season"))
    career_ppg = F.sum("pts").over(career_window) / F.sum("gp").over(career_window)
    experience = F.log(year - F.first(year).over(career_window) + 1)
    shrinkage = _PRIOR_GAMES / (F.col("gp") + _PRIOR_GAMES)
    previous_ppg = F.coalesce(F.lag(ppg).over(career_window), ppg)
    features = [
        ppg,
        previous_ppg,
        career_ppg,
        experience,
        experience * ppg,
        shrinkage,
        shrinkage * (career_ppg - ppg),
    ]
    features_df = get_scoring_stats(seasons).select(
        "player_id",
        "season",
        ppg.alias("last_ppg"),
        F.array(*features).alias("features"),
        F.when(
            F.lead(year).over(career_window) == year + 1,
            F.lead(ppg).over(career_window),
        ).alias("actual_ppg"),
    )

    is_training = (F.col("season") < season_name(last_year)) & F.isnotnull("actual_ppg")
    features_df, metrics = materialize_with_metrics(
        features_df, examples=F.count_if(is_training)
    )
    features_df = features_df.withColumn("features", array_to_vector(F.col("features")))
    test_df = features_df.filter(F.col("season") == season_name(last_year))
    if not metrics["examples"]:
        forecast = test_df.withColumn("prediction", F.col("last_ppg"))
    else:
        regression = LinearRegression(
            labelCol="actual_ppg", regParam=0.001, solver="normal"
        )
        forecast = regression.fit(features_df.filter(is_training)).transform(test_df)
    predicted_ppg = F.greatest("prediction", F.lit(0.0)).alias("predicted_ppg")
    return forecast.select("player_id", "last_ppg", predicted_ppg, "actual_ppg")


def predict_home_win_probability(snapshots: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on results before ``cutoff_date`` and predict the home win probability for games on or after it.

    Features compare both teams' mean margins over strictly earlier dates, overall and for the season to date.
    """
    results = materialize(get_game_results(snapshots))
    daily_totals = (
        explode_game_sides(results)
        .groupBy("team", "game_date")
        .agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))
    )

    def historical_mean_margin(*partition_cols: Column) -> Column:
        window = (
            Window.partitionBy("team", *partition_cols)
            .orderBy("game_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(
            F.sum("margin").over(window) / (F.sum("games").over(window) + _PRIOR_GAMES)
        )

    margins = F.array(
        historical_mean_margin(), historical_mean_margin(season_of(F.col("game_date")))
    )
    team_form = broadcast_if_small(
        daily_totals.select("team", "game_date", margins.alias("form"))
    )
    games = results.withColumn("home_won", F.col("home_score") > F.col("away_score"))
    for side in SIDES:
        games = games.join(
            team_form.toDF(f"{side}_team", "game_date", f"{side}_form"),
            [f"{side}_team", "game_date"],
        )

    is_training = F.col("game_date") < cutoff_date
    games, metrics = materialize_with_metrics(
        games,
        examples=F.count_if(is_training),
        wins=F.count_if(is_training & F.col("home_won")),
    )
    margin_diff = array_to_vector(
        F.zip_with("home_form", "away_form", lambda home, away: home - away)
    )
    games = games.withColumns(
        {"features": margin_diff, "label": F.col("home_won").cast("double")}
    )
    if metrics["wins"] in (0, metrics["examples"]):
        probability = F.lit((metrics["wins"] + 1) / (metrics["examples"] + 2))
    else:
        games = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(games.filter(is_training))
            .transform(games)
        )
        probability = vector_to_array(F.col("probability"))[1]
    return games.filter(~is_training).select(
        "game_id",
        "home_team",
        "away_team",
        "home_won",
        probability.alias("home_win_probability"),
    )


def predict_article_popularity(
    archive: DataFrame, cutoff_date: date, num_features: int = 2**16
) -> DataFrame:
    """Train on articles indexed before ``cutoff_date`` and predict ln(1 + popularity) for the rest.

    Features are the article's words, source, author and language. Feature hashing avoids building a vocabulary.
    """
    words = F.split(as_phrase(F.concat_ws(" ", *TEXT_FIELDS)), " ")
    metadata_terms = (
        F.concat_ws("=", F.lit(f"#{name}"), name)
        for name in ("news_source", "author", "lang")
    )
    article_terms = archive.select(
        "article_id",
        (F.col("indexed_at") >= F.lit(cutoff_date).cast("timestamp_ntz")).alias(
            "fresh"
        ),
        F.when(F.col("popularity") >= 0, F.log1p("popularity")).alias("label"),
        F.concat(F.array_distinct(words), F.array(*metadata_terms)).alias("terms"),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    train_label = F.when(~F.col("fresh"), F.col("label"))
    features_df, metrics = materialize_with_metrics(
        hashing_tf.transform(article_terms).drop("terms"),
        examples=F.count(train_label),
        mean=F.zeroifnull(F.avg(train_label)),
    )

    test_df = features_df.filter("fresh")
    if not metrics["examples"]:
        forecast = test_df.withColumn("prediction", F.lit(metrics["mean"]))
    else:
        regression = LinearRegression(
            regParam=0.06, elasticNetParam=0.3, solver="l-bfgs", maxIter=20
        )
        forecast = regression.fit(
            features_df.filter(train_label.isNotNull())
        ).transform(test_df)
    return forecast.select(
        "article_id",
        F.col("label").alias("actual_log_popularity"),
        F.col("prediction").alias("predicted_log_popularity"),
    )
