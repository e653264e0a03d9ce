"""Conditions in chat templates."""

from __future__ import annotations

import pytest

from fleet_delay.llm.chat_template import Template


@pytest.mark.parametrize(
    ("condition", "holds"),
    [
        ("not role == 'assistant'", True),
        ("not role == 'user'", False),
        ("not role != 'user' and text", True),
        ("not missing", True),
        ("not not role", True),
        ("role == 'x' or not (role == 'x' or role == 'user')", False),
        ("not role | upper == 'USER'", False),
    ],
)
def test_not_takes_in_the_comparison(condition, holds):
    pieces = Template("{% if " + condition + " %}yes{% else %}no{% endif %}")(role="user", text="hello")
    assert "".join(text for text, _ in pieces) == ("yes" if holds else "no")
