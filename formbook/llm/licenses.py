"""License notice detection with a paragraph classifier and template matching to confirm its predictions.

Multinomial logistic regression on word unigrams and bigrams separates the license families from an unknown
class. It is trained on augmented templates and a bounded sample of the corpus, and Platt scaling on a
holdout set calibrates the unknown class. Inference uses only SQL functions and does not shuffle any text.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.frames import bounded_sample, constant, constant_table, ticket
from formbook.llm.license_templates import (
    FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENSE_NAMES,
    NOTICE_PHRASES,
    LicenseFamily,
)
from formbook.sources.folders import short_lived_folders
from formbook.sources.tables import stage

UNKNOWN = "unknown"
WINDOW_WORDS = 64

# English stop words. They are only used as features in a bigram with a non-stop word.
STOP_WORDS = (
    *(
        "a",
        "an",
        "and",
        "are",
        "as",
        "at",
        "be",
        "by",
        "for",
        "from",
        "in",
        "is",
        "it",
        "no",
    ),
    *("of", "on", "or", "that", "the", "this", "to", "was", "with"),
)

# A paragraph ends at a blank line or at a line that ends a sentence. Other line breaks are line wrapping.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))\s*"
_LONG_PASSAGE_WORDS = 18
_NUM_AUGMENTATIONS = 8
_WORD_DROPOUT = 0.05
# At this word dropout rate a notice is no longer recognizable, so it serves as a negative example.
_NEGATIVE_DROPOUT = 0.9
_HOLDOUT_FRACTION = 0.2
_NUM_BUCKETS = 512
_WEIGHTS_SCHEMA = "array<map<string, array<double>>>"
_TEMPLATES_SCHEMA = "map<string, array<array<string>>>"


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier and its templates. Model size depends on the templates, not on the corpus.

    ``weights`` and ``templates`` are JSON strings. Map lookups in Spark are linear scans, so the n-gram
    weights are hash-bucketed into many small maps.
    """

    families: tuple[str, ...]
    words: tuple[str, ...]
    weights: str
    intercepts: tuple[float, ...]
    templates: str
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, ngrams: Column) -> Column:
        """Return the margin of each family, followed by the margin of the unknown class."""
        buckets = F.from_json(F.lit(self.weights), _WEIGHTS_SCHEMA)
        ngram_weights = F.array_compact(
            F.transform(
                ngrams, lambda ngram: F.try_element_at(buckets[_bucket(ngram)], ngram)
            )
        )
        intercepts = constant(self.intercepts, "array<double>")
        return F.aggregate(
            ngram_weights,
            intercepts,
            lambda acc, weights: F.zip_with(acc, weights, lambda a, b: a + b),
        )

    def known_odds(self, margins: Column) -> Column:
        """Return the uncalibrated log-odds of any known family versus the unknown class."""
        return (
            _log_sum_exp(F.slice(margins, 1, len(self.families)))
            - margins[len(self.families)]
        )

    def prediction(self, margins: Column) -> dict[str, Column]:
        """Return the predicted ``family``, its calibrated ``confidence`` and the ``unknown`` class probability."""
        family_margins = F.slice(margins, 1, len(self.families))
        unknown_prob = 1 / (
            1 + F.exp(self.slope * self.known_odds(margins) + self.shift)
        )
        best_index = (
            F.array_position(family_margins, F.array_max(family_margins)).cast("int")
            - 1
        )
        return {
            "family": constant(self.families, "array<string>")[best_index],
            "confidence": (1 - unknown_prob)
            * F.exp(F.array_max(family_margins) - _log_sum_exp(family_margins)),
            "unknown": unknown_prob,
        }

    def margin_of(self, family: Column, margins: Column) -> Column:
        """Look up the margin of the given family."""
        return F.element_at(
            margins,
            F.array_position(constant(self.families, "array<string>"), family).cast(
                "int"
            ),
        )

    def fits(self, ngrams: Column, margins: Column, min_match: float) -> Column:
        """Return the template matches, across all families, with a containment score of at least ``min_match``.

        Each match has its ``family``, that family's ``margin``, the matched n-grams (``found``) and whether
        the entire template matched (``whole``).
        """

        def match_family(family: Column, templates: Column) -> Column:
            def build_match(template: Column) -> Column:
                margin = self.margin_of(family, margins)
                matched = F.array_intersect(ngrams, template)
                fields = {
                    "family": family,
                    "margin": margin,
                    "found": matched,
                    "whole": F.size(matched) == F.size(template),
                }
                return F.struct(*(value.alias(name) for name, value in fields.items()))

            return F.transform(
                F.filter(
                    templates,
                    lambda template: _containment_score(ngrams, template) >= min_match,
                ),
                build_match,
            )

        return F.flatten(
            F.map_values(
                F.transform_values(
                    F.from_json(F.lit(self.templates), _TEMPLATES_SCHEMA), match_family
                )
            )
        )


@short_lived_folders()
def train_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    max_paragraphs: int = 2000,
    *,
    text_column: str = "text",
) -> LicenseModel:
    """Train the classifier on the family templates, with additional unknown examples from ``docs``.

    At most ``max_paragraphs`` paragraphs are sampled from the corpus. Those that resemble no template are
    labeled unknown. If the corpus is empty, only the built-in unknown examples are used.
    """
    spark = docs.sparkSession
    classes = [*families, UNKNOWN]
    templates_json = _serialize_template_ngrams(spark, families)
    notices = _build_notice_examples(spark, families)
    background = _sample_background(
        docs.select(F.col(text_column).alias("text")), max_paragraphs
    )
    synthetic_negatives = (
        _augment_notices(notices, _NEGATIVE_DROPOUT)
        .drop("family")
        .withColumn("weight", F.lit(1.0))
    )
    label = F.array_position(constant(classes, "array<string>"), F.col("family")) - 1
    examples = stage(
        _augment_notices(notices, _WORD_DROPOUT)
        .unionByName(
            _label_unknown_examples(
                background.unionByName(synthetic_negatives), templates_json
            )
        )
        .select(
            label.alias("label"),
            _ngram_features(F.col("words")).alias("grams"),
            "weight",
            "held_back",
        )
    )
    examples = examples.coalesce(1).sortWithinPartitions("label", "grams", "weight")

    vectorizer = CountVectorizer(inputCol="grams", outputCol="features", binary=True)
    vectorizer_model = vectorizer.fit(
        notices.select(_ngram_features(F.col("words")).alias("grams"))
    )
    classifier = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=2e-5,
        standardization=False,
        maxIter=50,
    )
    classifier_model = classifier.fit(
        vectorizer_model.transform(examples.filter(~F.col("held_back")))
    )
    weights = dict(
        zip(
            vectorizer_model.vocabulary,
            classifier_model.coefficientMatrix.toArray().T.tolist(),
            strict=True,
        )
    )
    unigrams = tuple(ngram for ngram in weights if " " not in ngram)
    intercepts = tuple(classifier_model.interceptVector.toArray().tolist())
    model = LicenseModel(
        tuple(families),
        unigrams,
        _serialize_bucketed_weights(spark, weights),
        intercepts,
        templates_json,
    )
    return _calibrate(model, examples.filter("held_back"))


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_match: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Classify every paragraph and return those more likely than not to name a known license.

    Long paragraphs are split into overlapping windows. Each window is matched against the templates of every
    family, and yields one row for its predicted family (the first on ties) and one per other confirmed family.

    Each row has the id, the zero-based ``paragraph`` and ``window`` indices, the ``words``, the ``family``, its
    ``confidence`` (its share of the window's known-license probability), the ``template_match`` (the highest
    containment score among the family's templates) and a ``confirmed`` flag. A notice is confirmed if a template
    reaches ``min_match`` and the match is not explained by another family's notice. Null or empty text yields
    no notices, duplicate rows yield duplicate notices, and other columns are ignored.
    """
    paragraphs = _split_paragraphs(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    )
    words = F.col("words")
    # Text with no in-vocabulary words has a zero feature vector and cannot match any template.
    has_features = F.exists(words, lambda word: word.isin(*model.words))
    windows = _split_windows(
        _with_columns_evaluated_once(paragraphs, words=_tokenize(F.col("text"))).filter(
            has_features
        )
    ).filter(has_features)
    scored = _with_columns_evaluated_once(
        windows, margins=model.margins(_ngram_features(words))
    )
    predictions = _with_columns_evaluated_once(
        scored, **model.prediction(F.col("margins"))
    )
    candidates = _with_columns_evaluated_once(
        predictions.filter(F.col("unknown") < 0.5), grams=_ngrams(words)
    )
    family, top_family, ngrams, margins = map(
        F.col, ("family", "likeliest", "grams", "margins")
    )
    matched = _with_columns_evaluated_once(
        candidates.withColumnRenamed("family", "likeliest"),
        fits=model.fits(ngrams, margins, min_match),
    )
    resolved = _with_columns_evaluated_once(
        matched, named=_resolve_families(F.col("fits"))
    )
    relative_prob = F.exp(
        model.margin_of(family, margins) - model.margin_of(top_family, margins)
    )
    family_templates = F.from_json(F.lit(model.templates), _TEMPLATES_SCHEMA)[family]
    return resolved.withColumn(
        "family", F.explode(F.array_union(F.array(top_family), "named"))
    ).select(
        F.col("id").alias(id_column),
        "paragraph",
        "window",
        "words",
        "family",
        (F.col("confidence") * relative_prob).alias("confidence"),
        _max_containment_score(ngrams, family_templates).alias("template_match"),
        F.array_contains("named", family).alias("confirmed"),
    )


def detect_document_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id with its confirmed ``families`` and the ``license`` with the highest total confidence.

    ``confidence``, ``template_match`` and ``paragraph`` come from that license's highest-confidence notice (the
    last on ties). With no confirmed notice, e.g. for null or empty text, the license is ``unknown`` and those
    columns are null. Rows with the same id, including a null id, are treated as one document. Empty input
    returns no rows.
    """
    notices = find_notices(
        docs, model, id_column=id_column, text_column=text_column
    ).filter("confirmed")
    best_notice = F.max(
        F.struct("confidence", "paragraph", "family", "template_match")
    ).alias("notice")
    family_scores = notices.groupBy(id_column, "family").agg(
        F.sum("confidence").alias("support"), best_notice
    )
    top_family_notice = F.max(F.struct("support", "notice"))["notice"].alias("notice")
    doc_licenses = (
        family_scores.unionByName(docs.select(id_column), allowMissingColumns=True)
        .groupBy(id_column)
        .agg(top_family_notice, F.sort_array(F.collect_set("family")).alias("families"))
    )
    license_name = F.coalesce("notice.family", F.lit(UNKNOWN)).alias("license")
    notice_columns = ["notice.confidence", "notice.template_match", "notice.paragraph"]
    return doc_licenses.select(id_column, license_name, *notice_columns, "families")


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so the optimizer does not inline them into downstream expressions."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    other_columns = [name for name in docs.columns if name != "text"]
    return docs.select(
        *other_columns,
        F.posexplode(F.split("text", _PARAGRAPH_END_PATTERN)).alias(
            "paragraph", "text"
        ),
    )


def _split_windows(paragraphs: DataFrame) -> DataFrame:
    """Split each paragraph into word windows with 50% overlap, so that any template fits in a single window."""
    stride = WINDOW_WORDS // 2
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - stride, F.lit(1)), F.lit(stride)
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, WINDOW_WORDS))
    return paragraphs.select(
        "id", "paragraph", F.posexplode(windows).alias("window", "words")
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column, predicate: Callable[[Column, Column], Column]) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words,
        next_words,
        lambda a, b: F.when(predicate(a, b), F.concat(a, F.lit(" "), b)),
    )
    return F.array_compact(bigrams)


def _ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams used for template matching."""
    return F.array_distinct(
        F.concat(words, _bigrams(words, lambda _, second: second.isNotNull()))
    )


def _ngram_features(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those that contain only stop words."""

    def is_content_word(word: Column) -> Column:
        return ~word.isin(*STOP_WORDS)

    bigrams = _bigrams(
        words, lambda first, second: is_content_word(first) | is_content_word(second)
    )
    return F.array_distinct(F.concat(F.filter(words, is_content_word), bigrams))


def _containment_score(ngrams: Column, template: Column) -> Column:
    return F.size(F.array_intersect(ngrams, template)) / F.size(template)


def _max_containment_score(ngrams: Column, templates: Column) -> Column:
    return F.array_max(
        F.transform(templates, lambda template: _containment_score(ngrams, template))
    )


def _resolve_families(matches: Column) -> Column:
    """Return the families with a template match that is not suppressed by another family's match.

    Related names can differ by one word: "GNU Lesser General Public License" contains most of a GPL template. A
    partial match is therefore suppressed by a full or higher-margin match on mostly the same n-grams. A match on
    boilerplate alone, such as "All rights reserved", is suppressed by any higher-margin match.
    """
    boilerplate_ngrams = _ngrams(_tokenize(F.lit(" ".join(NOTICE_PHRASES))))

    def suppresses(other: Column, match: Column) -> Column:
        has_higher_margin = other["margin"] > match["margin"]
        overlap_size = F.size(F.array_intersect(match["found"], other["found"]))
        mostly_overlaps = 2 * overlap_size > F.least(
            F.size(match["found"]), F.size(other["found"])
        )
        suppresses_partial = (
            ~match["whole"] & (other["whole"] | has_higher_margin) & mostly_overlaps
        )
        suppresses_boilerplate = has_higher_margin & (
            F.size(F.array_except(match["found"], boilerplate_ngrams)) == 0
        )
        return (other["family"] != match["family"]) & (
            suppresses_partial | suppresses_boilerplate
        )

    return F.array_distinct(
        F.filter(
            matches,
            lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
        )["family"]
    )


def _log_sum_exp(values: Column) -> Column:
    max_value = F.array_max(values)
    return max_value + F.log(
        F.aggregate(
            values, F.lit(0.0), lambda acc, value: acc + F.exp(value - max_value)
        )
    )


def _bucket(ngram: Column) -> Column:
    return F.pmod(F.hash(ngram), F.lit(_NUM_BUCKETS))


def _serialize_bucketed_weights(
    spark: SparkSession, weights: dict[str, list[float]]
) -> str:
    weight_map = constant(weights, "map<string, array<double>>")
    bucket_ids = F.sequence(F.lit(0), F.lit(_NUM_BUCKETS - 1))
    return _collect_as_json(
        spark,
        F.transform(
            bucket_ids,
            lambda bucket_id: F.map_filter(
                weight_map, lambda ngram, _: _bucket(ngram) == bucket_id
            ),
        ),
    )


def _serialize_template_ngrams(
    spark: SparkSession, families: Mapping[str, LicenseFamily]
) -> str:
    texts_by_family = constant(
        {name: spec.names + spec.passages for name, spec in families.items()},
        "map<string, array<string>>",
    )
    return _collect_as_json(
        spark,
        F.transform_values(
            texts_by_family,
            lambda _, texts: F.transform(F.transform(texts, _tokenize), _ngrams),
        ),
    )


def _collect_as_json(spark: SparkSession, value: Column) -> str:
    return spark.range(0, 1, numPartitions=1).select(F.to_json(value)).first()[0]


def _build_notice_examples(
    spark: SparkSession, families: Mapping[str, LicenseFamily]
) -> DataFrame:
    """Build tokenized examples from every name-phrase pair and passage, weighting names and passages equally."""
    rows = []
    for family, spec in {
        **families,
        UNKNOWN: LicenseFamily(OTHER_LICENSE_NAMES, HARD_NEGATIVES),
    }.items():
        rows += [
            (family, phrase.format(name), 1.0)
            for name in spec.names
            for phrase in NOTICE_PHRASES
        ]
        rows += [
            (family, passage, float(len(NOTICE_PHRASES))) for passage in spec.passages
        ]
        # Long passages are often only partially quoted, so also train on their first half.
        long_passages = [
            words
            for words in map(str.split, spec.passages)
            if len(words) >= _LONG_PASSAGE_WORDS
        ]
        rows += [
            (family, " ".join(words[: len(words) // 2]), 1.0) for words in long_passages
        ]
    records = [
        {"family": family, "text": text, "weight": weight}
        for family, text, weight in rows
    ]
    examples = constant_table(
        spark, records, "family: string, text: string, weight: double"
    )
    return _with_columns_evaluated_once(examples, words=_tokenize(F.col("text")))


def _augment_notices(notices: DataFrame, dropout: float) -> DataFrame:
    """Return each original notice plus several copies with words randomly dropped at the ``dropout`` rate."""
    variation = F.col("variation")
    copies = notices.withColumn(
        "variation", F.explode(F.sequence(F.lit(0), F.lit(_NUM_AUGMENTATIONS - 1)))
    )
    retained_words = F.filter(
        "words",
        lambda _, position: (variation == 0)
        | (ticket("text", variation, position) >= dropout),
    )
    is_holdout = (variation > 0) & (ticket("text", variation) < _HOLDOUT_FRACTION)
    augmented = _with_columns_evaluated_once(
        copies, kept=retained_words, held_back=is_holdout
    )
    return augmented.select(
        "family", F.col("kept").alias("words"), "weight", "held_back"
    )


def _sample_background(texts: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` paragraphs from the corpus."""
    sampled_texts = texts.filter(ticket("text") * texts.count() < limit)
    paragraphs = bounded_sample(
        stage(_split_paragraphs(sampled_texts).select("text").distinct()),
        ["text"],
        limit,
    )
    is_holdout = ticket("text", F.lit("held back")) < _HOLDOUT_FRACTION
    return _with_columns_evaluated_once(
        paragraphs,
        words=_tokenize(F.col("text")),
        weight=F.lit(1.0),
        held_back=is_holdout,
    ).drop("text")


def _label_unknown_examples(examples: DataFrame, templates_json: str) -> DataFrame:
    """Keep the examples that resemble no template and label them as unknown."""
    all_templates = F.flatten(
        F.map_values(F.from_json(F.lit(templates_json), _TEMPLATES_SCHEMA))
    )
    unmatched = _with_columns_evaluated_once(
        examples, grams=_ngrams(F.col("words"))
    ).filter(_max_containment_score(F.col("grams"), all_templates) < 0.5)
    return unmatched.drop("grams").withColumn("family", F.lit(UNKNOWN))


def _calibrate(model: LicenseModel, holdout: DataFrame) -> LicenseModel:
    scored = _with_columns_evaluated_once(
        holdout, margins=model.margins(F.col("grams"))
    )
    is_known = (F.col("label") < len(model.families)).cast("int")
    log_odds = scored.select(
        model.known_odds(F.col("margins")).alias("odds"), is_known.alias("label")
    )
    assembled = VectorAssembler(inputCols=["odds"], outputCol="features").transform(
        log_odds
    )
    platt_model = LogisticRegression(family="binomial", regParam=1e-4, maxIter=20).fit(
        assembled
    )
    return replace(
        model, slope=float(platt_model.coefficients[0]), shift=platt_model.intercept
    )
