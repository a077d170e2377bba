"""Aspect-based sentiment analysis using a lexicon learned from the reviews.

Based on aspect mining in Hu and Liu, "Mining and summarizing customer reviews" (2004).
A topic is a frequent noun, detected in English text by how often it follows "the". An opinion word
is any other word associated with significantly higher or lower ratings than average, across
products. Each opinion word is assigned to the nearest topic in its sentence.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingmill.functions.planning import lookup_by_key, evaluate_once
from ratingmill.functions.ratings import is_on_scale
from ratingmill.functions.text import combined_review_text, sentences, words
from ratingmill.operators.joins import join_lookup
from ratingmill.operators.selection import filter_rated_before
from ratingmill.operators.spreading import repartition_small_scan
from ratingmill.schema import MIDDLE_RATING
from ratingmill.sources.scratch import Sized, store

# A word must occur for at least this many products, which excludes names specific to one game.
MIN_PRODUCTS = 5

# A word is treated as a noun if at least this share of its occurrences follow "the".
MIN_NOUN_SHARE = 0.15

# Minimum shift in mean rating for an opinion word, in standard deviations and standard errors.
MIN_SHIFT = 0.1
MIN_STANDARD_ERRORS = 3.5

# Maximum distance, in words, between an opinion word and its topic.
MAX_OPINION_DISTANCE = 6

# Words that often follow "the" but should not be treated as nouns.
NOUN_STOPWORDS = (
    "best",
    "first",
    "last",
    "least",
    "next",
    "one",
    "second",
    "whole",
    "worst",
)

# These, and any word ending in n't, flip the polarity of an opinion within the next two words.
NEGATIONS = ("cannot", "hardly", "never", "no", "not")

_REVIEW_COLUMNS = ("_id", "asin", "overall")


def learn_lexicon(reviews: DataFrame) -> Sized:
    """Extract topic and opinion words from reviews, whose ratings must be on the scale.

    Returns word and tone (polarity), which is 1 or -1 for an opinion word and 0 for a topic.
    """
    mean, stddev = reviews.agg(F.avg("overall"), F.stddev_pop("overall")).first()
    shift = (F.avg("overall") - (mean or MIDDLE_RATING)) / (stddev or 1.0)
    word = F.col("word")
    follows_the = (
        F.count_if(_word_at_offset(-1) == "the") >= F.count("*") * MIN_NOUN_SHARE
    )
    stop_words = " ".join(StopWordsRemover.loadDefaultStopWords("english"))
    is_opinion = (
        f"abs(shift) >= greatest({MIN_SHIFT}, {MIN_STANDARD_ERRORS} / sqrt(uses))"
    )
    product_bit = "shiftleft(1L, int(xxhash64(asin) & 63))"
    tokens = _explode_words(reviews, F.array(combined_review_text()))
    # A hash bitmap gives a lower bound on distinct products without a row per word and product.
    candidates = store(
        tokens.groupBy("word")
        .agg(
            F.expr(f"bit_count(bit_or({product_bit})) >= {MIN_PRODUCTS} AS is_proven"),
            (follows_the & ~word.isin(*NOUN_STOPWORDS)).alias("is_noun"),
            shift.alias("shift"),
            F.expr("count(*) AS uses"),
        )
        .filter(f"uses >= {MIN_PRODUCTS} AND (is_noun OR {is_opinion})")
        .withColumn("tone", F.expr("if(is_noun, 0, int(signum(shift)))"))
        .select(evaluate_once(word).alias("word"), "tone", "is_proven")
        .filter(
            ~F.array_contains(words(F.lit(stop_words)), word) & ~_is_negation(word)
        ),
        {"doubtful": F.count_if(~F.col("is_proven"))},
    )
    accepted = candidates.frame.filter("is_proven").select("word", "tone")
    if not candidates.metrics["doubtful"]:
        return candidates.bounding(accepted)

    # Hash collisions can undercount, so use an exact distinct count for the remaining words.
    unverified = candidates.bounding(
        candidates.frame.filter("NOT is_proven"), candidates.metrics["doubtful"]
    )
    verified = (
        join_lookup(tokens.select("word", "asin"), unverified, ["word"])
        .groupBy("word", "tone")
        .agg(F.expr("count(DISTINCT struct(asin)) AS products"))
        .filter(f"products >= {MIN_PRODUCTS}")
    )
    lexicon = store(accepted.unionByName(verified.drop("products")))
    candidates.release()
    return lexicon


def score_topic_sentiment(reviews: DataFrame, lexicon: Sized) -> DataFrame:
    """Return the net polarity (tone) for each review and topic it expresses an opinion on.

    Reviews are scored row by row. Words are shuffled only if the lexicon is too large to
    broadcast, or for rows with a duplicate _id, which must be scored together as one review.
    """
    if not lexicon.fits_broadcast:
        return _score_by_join(reviews, lexicon)
    keyed = reviews.withColumn("_key", F.xxhash64("_id"))
    duplicate_keys = store(
        keyed.groupBy("_key").count().filter("count > 1").select("_key")
    )
    if not duplicate_keys.rows:
        return _score_by_broadcast(reviews, lexicon)
    unique = join_lookup(keyed, duplicate_keys, ["_key"], "left_anti")
    duplicates = join_lookup(keyed, duplicate_keys, ["_key"], "left_semi")
    return _score_by_broadcast(unique, lexicon).unionByName(
        _score_by_join(duplicates, lexicon)
    )


def explain_ratings(reviews: DataFrame, as_of: int) -> DataFrame:
    """Summarize sentiment and rating impact per product and topic.

    mentions: number of reviews with an opinion on the topic; praised and criticised count the
    positive and negative ones. topic_avg: mean rating of the mentions, alongside the product's
    avg_note. pull: the product's mean minus its mean without the mentions, or null if it has no
    other reviews. verdict: praised, criticised or mixed.
    """
    rated = filter_rated_before(reviews, as_of).filter(is_on_scale(F.col("overall")))
    # Materialize because the join's skew detection reads these rows twice.
    topics = store(
        score_topic_sentiment(rated, learn_lexicon(rated))
        .groupBy("asin", "topic")
        .agg(
            F.expr("count(*) AS mentions"),
            F.expr("count_if(tone > 0) AS praised"),
            F.expr("count_if(tone < 0) AS criticised"),
            F.expr("avg(overall) AS topic_avg"),
        )
    )
    products = rated.groupBy("asin").agg(
        F.expr("count(*) AS review_count"), F.expr("avg(overall) AS avg_note")
    )
    sentiment_label = (
        F.when(F.expr("praised > 2 * criticised"), "praised")
        .when(F.expr("criticised > 2 * praised"), "criticised")
        .otherwise("mixed")
    )
    impact = F.expr(
        "try_divide(mentions * (topic_avg - avg_note), review_count - mentions)"
    )
    joined = join_lookup(topics.frame, products, ["asin"], spread_by="topic")
    return joined.withColumns({"pull": impact, "verdict": sentiment_label}).drop(
        "review_count"
    )


def _score_by_broadcast(reviews: DataFrame, lexicon: Sized) -> DataFrame:
    """Score topic sentiment row by row, using a lexicon small enough to broadcast."""
    polarities = dict(lexicon.frame.select("word", "tone").collect())

    def with_polarity(word: Column) -> Column:
        return F.struct(
            word.alias("word"), lookup_by_key(polarities, word).alias("tone")
        )

    passages = F.transform(
        sentences(combined_review_text()),
        lambda s: F.transform(words(s), with_polarity),
    )
    opinions = F.sort_array(F.flatten(F.transform(passages, _match_opinions_to_topics)))
    # Sorting makes each topic's opinions contiguous, so find the indices where the topic changes.
    bounds = """filter(sequence(0, size(opinions)),
                       n -> NOT get(opinions, n).topic <=> get(opinions, n - 1).topic)"""
    topic_totals = """transform(slice(bounds, 2, size(bounds)), (stop, run) -> named_struct(
        'topic', opinions[stop - 1].topic,
        'tone', aggregate(sequence(bounds[run], stop - 1), 0L, (t, n) -> t + opinions[n].tone)))"""
    return (
        _select_review_texts(reviews)
        .select(*_REVIEW_COLUMNS, evaluate_once(opinions).alias("opinions"))
        .withColumn("bounds", evaluate_once(F.expr(bounds)))
        .select(*_REVIEW_COLUMNS, F.inline(F.expr(topic_totals)))
    )


def _match_opinions_to_topics(passage: Column) -> Column:
    """Return (topic, tone) for each opinion word with a nearby topic in a tagged passage."""

    def assign_topic(token: Column, position: Column) -> Column:
        # Break distance ties in favor of the later topic.
        offsets = [
            sign * distance
            for distance in range(1, MAX_OPINION_DISTANCE + 1)
            for sign in (1, -1)
        ]
        neighbors = {offset: F.get(passage, position + offset) for offset in offsets}
        topic = F.coalesce(*(F.when(x.tone == 0, x.word) for x in neighbors.values()))
        is_negated = _is_negation(neighbors[-1].word) | _is_negation(neighbors[-2].word)
        polarity = F.when(is_negated, -token.tone).otherwise(token.tone)
        return F.when(
            token.tone != 0, F.struct(topic.alias("topic"), polarity.alias("tone"))
        )

    return F.filter(
        F.transform(passage, assign_topic), lambda opinion: opinion.topic.isNotNull()
    )


def _score_by_join(reviews: DataFrame, lexicon: Sized) -> DataFrame:
    """Score topic sentiment by joining a lexicon of any size, combining rows with the same _id."""
    is_negated = _is_negation(_word_at_offset(-1)) | _is_negation(_word_at_offset(-2))
    tokens = _explode_words(reviews, sentences(combined_review_text())).withColumn(
        "is_negated", is_negated
    )
    topic_window = """(if(tone = 0, struct(position, word), NULL)) IGNORE NULLS
                OVER (PARTITION BY _id, passage_no ORDER BY position)"""
    # Break distance ties in favor of the later topic.
    nearest = f"""least(
        named_struct('away', nvl(next.position - position, {MAX_OPINION_DISTANCE + 1}), 'side', 0, 'it', next),
        named_struct('away', nvl(position - last.position, {MAX_OPINION_DISTANCE + 1}), 'side', 1, 'it', last))"""
    return (
        join_lookup(tokens.drop("words"), lexicon, ["word"], spread_by="_id")
        .selectExpr("*", f"lag{topic_window} AS last", f"lead{topic_window} AS next")
        .withColumn("nearest", F.expr(nearest))
        .filter(f"tone != 0 AND nearest.away <= {MAX_OPINION_DISTANCE}")
        .groupBy("_id", "asin", "overall", F.col("nearest.it.word").alias("topic"))
        .agg(F.expr("sum(if(is_negated, -tone, tone)) AS tone"))
    )


def _select_review_texts(reviews: DataFrame) -> DataFrame:
    return repartition_small_scan(
        reviews.select(*_REVIEW_COLUMNS, "summary", "reviewText")
    )


def _explode_words(reviews: DataFrame, passages: Column) -> DataFrame:
    """Explode each review's passages into one row per word, with its position in the passage."""
    return (
        _select_review_texts(reviews)
        .select(*_REVIEW_COLUMNS, F.posexplode(passages).alias("passage_no", "passage"))
        .select(
            *_REVIEW_COLUMNS,
            "passage_no",
            evaluate_once(words(F.col("passage"))).alias("words"),
        )
        .select("*", F.posexplode("words").alias("position", "word"))
    )


def _word_at_offset(offset: int) -> Column:
    return F.expr(f"get(words, position + {offset})")


def _is_negation(word: Column) -> Column:
    return word.isin(*NEGATIONS) | word.endswith("n't")
