"""The documents, "toxic" word, pages and chat turns in these tests are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from dimflow.llm import bpe, cli
from tests.llm.support import to_multiset, generate_text, table


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that resolves paths under `tmp_path` and returns the DataFrame written to `out`, if any."""

    def run_command(command, *args, **paths):
        path_options = [
            f"--{name.replace('_', '-')}={tmp_path / path}"
            for name, path in paths.items()
        ]
        cli.main([command, *args, *path_options])
        return (
            spark.read.parquet(str(tmp_path / paths["out"])) if "out" in paths else None
        )

    return run_command


@pytest.mark.parametrize(
    "command", [function.__name__.replace("_", "-") for function in cli.COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: python -m dimflow.llm {command}" in capsys.readouterr().out


def test_trained_model_is_reused_on_new_documents(spark, tmp_path, run):
    docs = [
        (doc_id, generate_text(doc_id, 20) + " blorf" * (doc_id % 3 == 0))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(150)]
    table(spark, docs).write.parquet(f"{tmp_path}/labelled")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels")
    table(spark, [(1, "a blorf"), (2, "a kind word")]).write.parquet(f"{tmp_path}/new")

    run("train-toxicity", docs="labelled", labels="labels", model="model.json")
    assert (
        run(
            "drop-toxic", "--threshold=1", docs="new", model="model.json", out="all"
        ).count()
        == 2
    )
    run("drop-toxic", docs="new", model="model.json", out="clean")
    decoded_df = bpe.decode(
        run("tokenize", docs="clean", out="tokens"), bpe.ByteBpe.from_rank_file()
    )
    assert decoded_df.select("doc_id", "decoded").collect() == [(2, b"a kind word")]
    with pytest.raises(AnalysisException, match="already exists"):
        run("tokenize", docs="new", out="tokens")


def test_classifies_urls_from_rules_file_and_round_trips_warc(spark, tmp_path, run):
    pages = [
        (1, "http://a.example/ads/1", "<p>one"),
        (2, "http://a.example/news", "<p>two"),
    ]
    table(spark, pages, "page_id bigint, url string, html string").write.parquet(
        f"{tmp_path}/pages"
    )
    (tmp_path / "rules.txt").write_text("allow a.example\n\nblock a.example /ads/\n")
    classified_df = run(
        "judge-urls", pages="pages", rules_file="rules.txt", out="judged"
    )
    assert dict(classified_df.select("page_id", "verdict").collect()) == {
        1: "block",
        2: "allow",
    }

    run("write-warc", pages="pages", archives="warc")
    chunks_df = run(
        "read-warc", "--chunk-bytes=3", archives="warc", out="chunks"
    ).select("page_id", "chunk_no", "data")
    assert to_multiset(chunks_df.collect()) == to_multiset(
        [(1, 0, b"<p>"), (1, 1, b"one"), (2, 0, b"<p>"), (2, 1, b"two")]
    )


def test_formats_chats_with_template_file(spark, tmp_path, run):
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    table(
        spark, turns, "conv_id bigint, turn int, role string, text string"
    ).write.parquet(f"{tmp_path}/turns")
    (tmp_path / "plain.jinja").write_text(
        "{% for m in messages %}{{ m.role }}: {{ m.content }};{% endfor %}"
    )
    formatted_df = run(
        "format-chats", turns="turns", template_file="plain.jinja", out="chats"
    )
    assert formatted_df.first().text == "user: Hi;assistant: Hello;"
