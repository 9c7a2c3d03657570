"""CLI for the corpus operators. Commands read and write Parquet and never overwrite existing data.

Each command's options are derived from its function signature. DataFrame parameters are passed as Parquet paths,
and a returned DataFrame is written to `--out`.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from dimflow import files
from dimflow.llm import (
    bpe,
    chat,
    decontamination,
    licenses,
    quality,
    repeats,
    simhash,
    toxicity,
    urls,
    warc,
)
from dimflow.session import get_session


def write_warc(pages: DataFrame, archives: str) -> None:
    """Write (page_id, url, html) pages as WARC archives in a new directory."""
    warc.write_pages(pages, archives)


def read_warc(archives: str, chunk_bytes: int = warc.CHUNK_BYTES) -> DataFrame:
    """Read a directory of WARC archives into a table of payload chunks."""
    return warc.read_chunks(get_session(), archives, chunk_bytes)


def tokenize(docs: DataFrame, rank_file: str = "") -> DataFrame:
    """Add token ids to each document, using the multilingual rank file in TOKENIZER_DIR by default."""
    return bpe.encode(docs, bpe.ByteBpe.from_rank_file(rank_file))


def remove_repeats(docs: DataFrame, min_bytes: int = repeats.MIN_BYTES) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence."""
    return repeats.remove_repeats(docs, min_bytes)


def train_toxicity(docs: DataFrame, labels: DataFrame, model: str) -> None:
    """Train a toxicity classifier on (doc_id, toxic) labels and save it to a new file."""
    toxicity.train(docs, labels).save(docs.sparkSession, model)


def drop_toxic(
    docs: DataFrame, model: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Drop documents that a saved model classifies as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.ToxicityModel.load(docs.sparkSession, model), threshold
    )


def format_chats(turns: DataFrame, template_file: str = "") -> DataFrame:
    """Render (conv_id, turn, role, text) rows with loss masks, using ChatML by default."""
    template = (
        files.read_text(turns.sparkSession, template_file)
        if template_file
        else chat.CHATML
    )
    return chat.format_conversations(turns, template)


def judge_quality(
    docs: DataFrame, cutoff_quantile: float = quality.CUTOFF_QUANTILE
) -> DataFrame:
    """Compute text statistics for each document and check for outliers by language and source."""
    return quality.evaluate_quality(docs, cutoff_quantile)


def train_licenses(docs: DataFrame, model: str) -> None:
    """Train a classifier to distinguish standard licence text from corpus text and save it to a new file."""
    licenses.train(docs).save(docs.sparkSession, model)


def scan_licenses(docs: DataFrame, model: str) -> DataFrame:
    """Annotate each document with the licences detected by a saved model."""
    return licenses.scan(docs, licenses.LicenseModel.load(docs.sparkSession, model))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = decontamination.THRESHOLD
) -> DataFrame:
    """Drop documents that contain most of any item in the (item_id, text) benchmark."""
    return decontamination.drop_contaminated(docs, benchmark, threshold=threshold)


def judge_urls(pages: DataFrame, rules_file: str = "") -> DataFrame:
    """Classify pages as allowed or blocked by URL. Rules are listed one per line, e.g. `block example.org /ads/`."""
    lines = (
        files.read_text(pages.sparkSession, rules_file).splitlines()
        if rules_file
        else []
    )
    return urls.classify_urls(
        pages, [urls.Rule(*line.split()) for line in lines if line.strip()]
    )


def drop_near_duplicates(
    docs: DataFrame, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Drop near-duplicates, keeping one document per connected component of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, max_distance=max_distance)


COMMANDS: list[Callable[..., DataFrame | None]] = [
    write_warc,
    read_warc,
    tokenize,
    remove_repeats,
    train_toxicity,
    drop_toxic,
    format_chats,
    judge_quality,
    train_licenses,
    scan_licenses,
    drop_contaminated,
    judge_urls,
    drop_near_duplicates,
]


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("out", None)
    spark = get_session()
    param_types = inspect.get_annotations(command)
    tables = {
        name: spark.read.parquet(path)
        for name, path in options.items()
        if param_types[name] is DataFrame
    }
    if (result := command(**options | tables)) is not None:
        result.write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m dimflow.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = command.__doc__
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in signature.parameters.items():
            flag = f"--{name.replace('_', '-')}"
            if parameter.annotation is DataFrame:
                subparser.add_argument(flag, required=True, metavar="PARQUET")
            elif parameter.default is parameter.empty:
                subparser.add_argument(flag, required=True, type=parameter.annotation)
            else:
                help_text = "default: %(default)s" if parameter.default else None
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    type=parameter.annotation,
                    help=help_text,
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--out",
                required=True,
                metavar="PARQUET",
                help="new path for the result",
            )
    return parser
