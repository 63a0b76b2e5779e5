"""Tests for the chat template language. All messages are synthetic."""

import pytest

from cartwake.llm.template_compiler import Template
from cartwake.llm.template_syntax import Constant, MessageLoop, Print, TemplateError

MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Héllo😀"},
]


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "wanted"),
    [
        ("{{ '[' + m['content'] | trim | upper + ']' }}", "[HI][HÉLLO😀]"),
        ("{{ loop.index ~ '/' ~ loop.length }}{{ ',' if not loop.last }}", "1/2,2/2"),
        ("{{ 'even' if loop.index0 % 2 == 0 else 'odd' }}", "evenodd"),
        ("{% if m.role == 'x' %}a{% elif loop.first %}b{% else %}c{% endif %}", "bc"),
        ("{{ m.role not in ['user', 'system'] and 'yes' or 'no' }}", "noyes"),
        ("{{ m.name | default('?') }}{{ m.role[-1] }}{{ m.role[99] }}", "?r?t"),
        ('  {#- note -#}  {{- "}}\\n" -}}  ', "}}\n}}\n"),
        (
            "{% set x = 1 %}{% if loop.last %}{% set x = 2 %}{% endif %}{{ x + 1 - 3 }}",
            "-10",
        ),
        (
            "{{ m.content.strip()[:2] }}{{ m.role[-2:] }}{{ upper(m.role[1:2]) }}",
            "HierSHéntS",
        ),
        ("{{ 't' if tools is defined }}{{ 'n' if m.name is not defined }}", "nn"),
        ("{{ messages[-1].role[0] }}{{ messages | length }}{{ messages[2] }}", "a2a2"),
        ("{{ m.__class__ }}{{ m.role.upper }}{{ loop['__init__'] }}", ""),
    ],
)
def test_renders_expected_text(body, wanted):
    assert Template(wrap_in_message_loop(body)).render(MESSAGES).text == wanted


def test_folds_constants_and_eliminates_dead_branches():
    source = "{{ bos | upper }}{{ 1 + 2 }}" + wrap_in_message_loop(
        "a{% if debug %}{{ m }}{% endif %}{{ bos }}"
    )
    tree = Template(source, {"bos": "<s>", "debug": False}).tree
    assert tree == (
        Print(Constant("<S>3")),
        MessageLoop("m", (Print(Constant("a<s>")),)),
    )


def test_generation_spans_use_code_point_offsets():
    template = Template(
        wrap_in_message_loop("😀{% generation %}{{ m.content }}{% endgeneration %}")
    )
    output = template.render(MESSAGES)
    assert [output.text[start:end] for start, end in output.spans] == [
        " Hi ",
        "Héllo😀",
    ]


def test_concatenated_partial_renders_match_full_render():
    template = Template(
        "{% set s = '-' %}<"
        + wrap_in_message_loop("{{ loop.index ~ s ~ loop.last }}")
        + ">"
    )
    parts = [
        template.render([message], offset, 2).text
        for offset, message in enumerate(MESSAGES)
    ]
    assert "".join(parts) == template.render(MESSAGES).text == "<1-False2-True>"
    assert template.render([]).text == "<>"


def test_loop_variables_are_relative_to_slice():
    template = Template(
        "{% for m in messages[1:-1] %}{{ loop.index ~ loop.last }}{% endfor %}"
    )
    assert template.render(MESSAGES * 2).text == "1False2True"
    assert template.render([]).text == ""


@pytest.mark.parametrize(
    ("source", "reason"),
    [
        (
            wrap_in_message_loop("{{ raise_exception('too long') if loop.index > 2 }}"),
            "too long",
        ),
        (wrap_in_message_loop("{{ messages[1].role }}"), "first and the last"),
        (
            "{% for m in messages if not messages[2:] else 'ab' %}{% endfor %}",
            "must run over",
        ),
    ],
)
def test_render_raises_only_for_unsupported_conversations(source, reason):
    template = Template(source)
    template.render(MESSAGES)
    with pytest.raises(TemplateError, match=reason):
        template.render(MESSAGES * 2)


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        wrap_in_message_loop("") * 2,
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("{{ open }}"),
        wrap_in_message_loop("{{ m | eval }}"),
        wrap_in_message_loop("{{ eval('1') }}"),
        wrap_in_message_loop("{{ m is callable }}"),
        wrap_in_message_loop("{{ m.role.format(m) }}"),
        wrap_in_message_loop("{{ 'a' * 99 }}"),
        wrap_in_message_loop("{{ '%99s' % 1 }}"),
        wrap_in_message_loop("{{ m"),
        wrap_in_message_loop("{% include 'x' %}"),
        wrap_in_message_loop("{% if m %}"),
        wrap_in_message_loop(
            "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}"
        ),
    ],
)
def test_rejects_invalid_templates_at_compile_time(source):
    with pytest.raises(TemplateError):
        Template(source)
