"""Detect license statements with a paragraph classifier and confirm them against templates.

The classifier is a multinomial logistic regression on binary word unigram and bigram features. It learns the
license families from templates combined with background paragraphs from the corpus, and the `unknown` class from
background paragraphs alone and hard negatives. Held-out examples are used to calibrate its confidence and the
`unknown` intercept. Inference is one SQL expression with the model inlined as literals: no Python UDF or shuffle.
"""

import json
import zlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow import files
from dimflow.llm.corpus import bind, text_or_empty
from dimflow.llm.license_notices import UNKNOWN, standard_templates
from dimflow.scratch import materialize, scratch_scope

MAX_BACKGROUND = 2000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75

_VARIANTS = 12
_HELD_OUT_EVERY = 4
_INDEX_BUCKETS = 2048
# A newline ends a paragraph only after a sentence or before a blank line; others are treated as line wrapping.
_PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)\s*"


@dataclass(frozen=True)
class LicenseModel:
    """Classifier `weights` by n-gram and family, with each family's `templates` as `vocabulary` indexes of bigrams.

    The first family is `unknown`. The vocabulary comes from the templates only, so it does not grow with the corpus.
    """

    families: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file on any Hadoop file system."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LicenseModel":
        return cls(**json.loads(files.read_text(spark, path)))


def train(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_background: int = MAX_BACKGROUND,
) -> LicenseModel:
    """Train on (family, text) `templates` and one paragraph from each of up to `max_background` documents.

    Documents are sampled by a hash of their text. Paragraphs that match a template are excluded from the
    background sample. If `docs` is empty, the model is trained on the templates alone.
    """
    templates = list(templates or standard_templates())
    families = [UNKNOWN, *sorted({family for family, _ in templates} - {UNKNOWN})]
    records = [
        {"label": families.index(family), "text": text} for family, text in templates
    ]
    templates_df = docs.sparkSession.range(1).select(
        F.inline(_array_literal(records, "struct<label:int,text:string>"))
    )

    ngram_rows = templates_df.select(
        "label", F.array_distinct(_extract_ngrams(_extract_words(F.col("text"))))
    ).collect()
    vocab_index = {
        ngram: i
        for i, ngram in enumerate(
            sorted({ngram for _, ngrams in ngram_rows for ngram in ngrams})
        )
    }
    templates_by_family = [[] for _ in families]
    for label, ngrams in ngram_rows:
        if label:
            templates_by_family[label].append(
                [
                    vocab_index[ngram]
                    for ngram in ngrams
                    if " " in ngram or len(ngrams) == 1
                ]
            )
    model = LicenseModel(families, list(vocab_index), [], [], templates_by_family)

    with scratch_scope():
        examples = materialize(
            _build_training_examples(
                templates_df,
                materialize(_sample_background(docs, model, max_background)),
            )
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            model.vocabulary, "grams", "features", binary=True
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=40
        )
        lr_model = estimator.fit(vectorizer.transform(examples.filter("NOT held_out")))
        weights = lr_model.coefficientMatrix.toArray().T.tolist()
        model = replace(
            model,
            weights=weights,
            intercepts=lr_model.interceptVector.toArray().tolist(),
        )
        return _calibrate(model, examples.filter("held_out"))


def scan(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Scan each row's `text` and add its `findings`, confirmed `families` and most probable `license`.

    Every paragraph is classified, indexed from 0, and yields a finding if its predicted license family reaches
    `min_probability`. Its `similarity` is the highest fraction of bigrams it contains from any of that family's
    templates, and it is `confirmed` if this reaches `min_similarity`. `license` comes from the most probable
    confirmed finding, the earliest on a tie, or is `unknown` if there is none (e.g. for null or empty text).

    Rows are processed independently, so duplicates do not affect results, and empty input gives empty output.
    Other columns pass through unless they share a name with an output column.
    """
    families = _array_literal(model.families, "string")
    templates = _array_literal(model.templates, "array<array<int>>")

    def build_finding(
        paragraph_index: Column, features: Column, probs: Column
    ) -> Column:
        label = F.array_position(probs, F.array_max(probs)).cast("int") - 1
        similarity = _similarity(features, templates[label])
        fields = {
            "paragraph": paragraph_index,
            "family": families[label],
            "probability": F.array_max(probs),
            "similarity": similarity,
            "confirmed": similarity >= min_similarity,
        }
        is_license = (label > 0) & (F.array_max(probs) >= min_probability)
        return F.when(
            is_license, F.struct([value.alias(name) for name, value in fields.items()])
        )

    def classify_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
        def predict(features: Column) -> Column:
            return bind(
                _softmax(_margins(features, model)),
                lambda probs: build_finding(paragraph_index, features, probs),
            )

        return bind(
            _feature_indexes(_extract_ngrams(_extract_words(paragraph)), model), predict
        )

    findings = F.array_compact(
        F.transform(F.split(text_or_empty(), _PARAGRAPH_BREAK), classify_paragraph)
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    ranked = F.transform(
        confirmed,
        lambda finding: F.struct(-finding["probability"], finding.alias("found")),
    )
    return docs.withColumn("findings", findings).withColumns(
        {
            "families": F.sort_array(F.array_distinct(confirmed["family"])),
            "license": F.coalesce(
                F.array_min(ranked)["found"]["family"], F.lit(UNKNOWN)
            ),
        }
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Encode a list as a single array literal, which is much cheaper to plan than one expression per value."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(words: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    return bind(words, append_bigrams)


def _feature_indexes(ngrams: Column, model: LicenseModel) -> Column:
    """Return the distinct vocabulary indexes of `ngrams`. Map literal lookups are linear, so the map is hash-bucketed."""
    buckets = [{} for _ in range(_INDEX_BUCKETS)]
    for i, ngram in enumerate(model.vocabulary):
        buckets[zlib.crc32(ngram.encode()) % _INDEX_BUCKETS][ngram] = i
    vocab_index = _array_literal(buckets, "map<string,int>")
    indexes = F.transform(
        ngrams,
        lambda ngram: vocab_index[F.crc32(ngram.cast("binary")) % _INDEX_BUCKETS][
            ngram
        ],
    )
    return F.array_compact(F.array_distinct(indexes))


def _margins(features: Column, model: LicenseModel) -> Column:
    weights = _array_literal(model.weights, "array<double>")
    intercepts = _array_literal(model.intercepts, "double")
    return F.aggregate(
        features,
        intercepts,
        lambda acc, i: F.zip_with(acc, weights[i], lambda a, b: a + b),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _softmax(margins: Column) -> Column:
    def exponentiate(margins: Column) -> Column:
        return bind(
            F.array_max(margins),
            lambda max_margin: F.transform(
                margins, lambda margin: F.exp(margin - max_margin)
            ),
        )

    def normalize(values: Column) -> Column:
        return bind(
            _array_sum(values),
            lambda total: F.transform(values, lambda value: value / total),
        )

    return bind(bind(margins, exponentiate), normalize)


def _similarity(features: Column, templates: Column) -> Column:
    scores = F.transform(
        templates,
        lambda template: F.try_divide(
            F.size(F.array_intersect(template, features)), F.size(template)
        ),
    )
    return F.coalesce(F.array_max(scores), F.lit(0.0))


def _sample_background(docs: DataFrame, model: LicenseModel, limit: int) -> DataFrame:
    """Sample up to `limit` distinct non-license paragraphs plus an empty one, as `words` with a zero-based `number`."""
    texts = docs.select(text_or_empty().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sampled_hashes = texts.select("draw").distinct().orderBy("draw").limit(limit)
    paragraph = bind(
        F.split("text", _PARAGRAPH_BREAK),
        lambda parts: parts[F.pmod("draw", F.size(parts))],
    )
    sample = texts.join(F.broadcast(sampled_hashes), "draw").select(
        _extract_words(paragraph).alias("words")
    )
    sample = materialize(
        sample.union(
            docs.sparkSession.range(1).select(_extract_words(F.lit("")))
        ).distinct()
    )

    templates = _array_literal(
        [ngrams for family in model.templates for ngrams in family], "array<int>"
    )
    similarity = bind(
        _feature_indexes(_extract_ngrams(F.col("words")), model),
        lambda features: _similarity(features, templates),
    )
    row_index = F.row_number().over(Window.orderBy("words")) - 1
    return sample.filter(similarity < MIN_SIMILARITY).withColumn("number", row_index)


def _build_training_examples(
    templates_df: DataFrame, background: DataFrame
) -> DataFrame:
    """Build labeled n-grams from background paragraphs and template variants, half prefixed with background text.

    Long templates also get 10% word dropout so that the model does not rely on any single word.
    """
    variants = templates_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS - 1)))
    )
    variant_hash = F.xxhash64("text", "variant")
    words = _extract_words(F.col("text"))
    retained_words = F.filter(
        words, lambda _, i: F.pmod(F.xxhash64(variant_hash, i), 10) > 0
    )
    variants = variants.select(
        "label",
        F.when(F.size(words) > 15, retained_words).otherwise(words).alias("wording"),
        (F.pmod(variant_hash, background.count()) * (F.col("variant") % 2)).alias(
            "number"
        ),
        (F.col("variant") >= _VARIANTS - _VARIANTS // _HELD_OUT_EVERY).alias(
            "held_out"
        ),
    )
    augmented = variants.join(background, "number").selectExpr(
        "label", "concat(words, wording) AS words", "held_out"
    )
    negatives = background.select(
        F.lit(0), "words", F.col("number") % _HELD_OUT_EVERY == 1
    )
    examples = augmented.union(negatives).select(
        "label", "held_out", _extract_ngrams(F.col("words")).alias("grams")
    )
    return examples.repartition(1).sortWithinPartitions("label", "grams")


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Grid-search a margin scale and `unknown` shift that minimize log loss on `examples` with Platt's soft targets."""
    smoothing = 1 / (examples.count() + 2)
    scored = materialize(
        examples.select(
            "label",
            _margins(_feature_indexes(F.col("grams"), model), model).alias("margins"),
        )
    )
    grid = [
        {"scale": 2 ** (step / 3), "shift": shift / 2}
        for step in range(-3, 6)
        for shift in range(-4, 5)
    ]
    trials = scored.select(
        "*", F.inline(_array_literal(grid, "struct<scale:double,shift:double>"))
    )

    adjusted_margins = F.expr(
        "transform(margins, (margin, place) -> scale * margin + if(place = 0, shift, 0))"
    )
    class_losses = F.transform(
        _softmax(adjusted_margins), lambda prob: -F.log(F.greatest(prob, F.lit(1e-300)))
    )
    loss = bind(
        class_losses,
        lambda losses: (1 - smoothing) * losses[F.col("label")]
        + smoothing * _array_sum(losses) / F.size(losses),
    )
    total_losses = trials.groupBy("scale", "shift").agg(F.sum(loss).alias("loss"))
    scale, shift, _ = total_losses.orderBy("loss", "scale", "shift").first()

    intercepts = [
        scale * intercept + shift * (not label)
        for label, intercept in enumerate(model.intercepts)
    ]
    weights = [[round(scale * weight, 4) for weight in row] for row in model.weights]
    return replace(model, weights=weights, intercepts=intercepts)
