"""All chat turns in these tests are synthetic, including the turn injection attempts."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimflow.llm import chat
from dimflow.llm.templates import (
    PartialList,
    Node,
    TemplateError,
    compile_template,
    fold_constants,
    parse,
    unescape_controls,
)
from tests.llm.support import to_multiset, table, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"<|\\\né%", "<|im_end|>", "<|im_start|>", "assistant", "{{ 1 }}"])
).map("".join)
NUMBERED_TEMPLATE = (
    "{{ messages[0].role }}/{{ messages | length }}:{% for m in messages %}{{ loop.index }}"
    "{% generation %}{{ m.content }}{% endgeneration %}{{ '.' if loop.last else ',' }}{% endfor %}{{ end }}"
)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ 1 + 7 % 4 - -2 }} {{ 7 // 2 ~ 'x' }}", "6 3x"),
        ("{{ '[' + messages[0]['content'] | trim | upper + ']' }}", "[BE BRIEF.]"),
        (
            "{% for m in messages[1:] %}{{ m.role }}{{ loop.index0 }}{{ loop.first }}{% endfor %}",
            "user0True",
        ),
        (
            "{% if missing %}a{% elif messages[-1].role in ['user', 'tool'] %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{{ missing is not defined and not false }} {{ missing or 'x' }} {{ 1 not in [2] }}",
            "True x True",
        ),
        (
            "{% set a = 1 %}{% for m in messages %}{% set a = 2 %}{{ a }}{% endfor %}{{ a }}",
            "221",
        ),
        ("a {#- don't -#} b \n{{- '}}\\n' -}}\n c", "ab}}\nc"),
        (
            "{{ missing.deeper[3] }}{{ missing | default('d') }}{{ [1, 'é'] | tojson }}",
            'd[1, "é"]',
        ),
        ("{{ messages.__class__ }}{{ ''.format }}{{ messages[0].items }}", ""),
        ("{% if missing %}{{ raise_exception('never') }}{{ 1 // 0 }}{% endif %}", ""),
    ],
)
def test_renders_supported_template_syntax(source, expected):
    assert compile_template(source)(messages=MESSAGES).text == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('x') }}",
        "{{ messages.pop() }}",
        "{{ 'a' * 9 }}",
        "{{ '%9s' % 'a' }}",
        "{{ 1 | eval }}",
        "{% import 'os' %}",
        "{% if true %}",
        "{% endfor %}",
        "{{ 1",
        "{{ }}",
        "{{ [1 }}",
        "{{ raise_exception('roles must alternate') }}",
    ],
)
def test_rejects_malformed_templates_and_sandbox_violations(source):
    with pytest.raises(TemplateError):
        compile_template(source)(messages=MESSAGES)


def test_constant_folding_merges_text_and_skips_reassigned_variables():
    source = "a{{ bos | upper ~ 1 + 1 if false else bos }}{% if flag and x %}{{ x }}{% endif %}c"
    tree = fold_constants(parse(source), {"bos": "b", "flag": 0})
    assert tree.children == (Node("print", children=(Node("constant", "abc"),)),)
    assert compile_template("{{ a }}{% set a = 2 %}{{ a }}", {"a": 1})().text == "12"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT), max_size=4
    )
)
def test_adversarial_input_cannot_inject_turns_or_escape_loss_mask(turns):
    rendered = compile_template(chat.CHATML)(
        messages=[{"role": role, "content": text} for role, text in turns]
    )
    assert chat.parse_chatml(rendered.text) == turns
    assert rendered.text.count("<|") == 2 * len(turns)
    target_texts = [
        unescape_controls(rendered.text[start:stop]) for start, stop in rendered.spans
    ]
    assert target_texts == [
        text for role, text in turns if role == "assistant" and text
    ]


@pytest.mark.parametrize(
    "source",
    [
        "{{ messages[-1] }}",
        "{{ messages | tojson }}",
        "{% for m in messages %}{% endfor %}" * 2,
    ],
)
def test_template_requiring_all_turns_rejects_partial_list(source):
    with pytest.raises(TemplateError, match="whole conversation"):
        compile_template(source)(messages=PartialList(MESSAGES, 0, 9, MESSAGES[0]))


def test_segments_concatenate_to_full_conversation(spark):
    turn_counts = {1: 8, 2: 3, None: 4}
    rows = [
        (conv_id, turn // 2, f"r{turn}", f"t{turn}")
        for conv_id, n in turn_counts.items()
        for turn in range(n)
    ]
    segments_df = chat.format_conversations(
        table(spark, rows[::-1], TURNS_SCHEMA),
        NUMBERED_TEMPLATE,
        {"end": "!"},
        segment_turns=3,
    )
    assert to_multiset(row[:3] for row in segments_df.collect()) == to_multiset(
        [
            (1, 0, "r0/8:1t0,2t1,3t2,"),
            (1, 1, "4t3,5t4,6t5,"),
            (1, 2, "7t6,8t7.!"),
            (2, 0, "r0/3:1t0,2t1,3t2.!"),
            (None, 0, "r0/4:1t0,2t1,3t2,"),
            (None, 1, "4t3.!"),
        ]
    )


@pytest.mark.parametrize("segment_turns", [2, chat.SEGMENT_TURNS])
def test_edge_case_turns_round_trip_in_order(spark, segment_turns):
    long_text = "\N{EARTH GLOBE EUROPE-AFRICA}<|" * 200_000
    duplicate_turns = [(3, "assistant", "b")] * 2
    turns = [
        (-1, None, "a"),
        (0, "assistant", long_text),
        (0, "user", None),
        *duplicate_turns,
        (None, "user", "c"),
    ]
    turns_df = with_conflicting_columns(
        table(spark, [(1, *turn) for turn in reversed(turns)], TURNS_SCHEMA)
    )
    (digest_row,) = chat.digest_conversations(
        chat.format_conversations(turns_df, segment_turns=segment_turns)
    ).collect()
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    assert digest_row[:3] == (1, 6, hashlib.sha256(transcript.encode()).hexdigest())
    assert digest_row[3:5] == (
        len(long_text) + 2,
        hashlib.sha256(f"{long_text}bb".encode()).hexdigest(),
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        chat.digest_conversations(
            chat.format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
