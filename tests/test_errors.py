"""Error texts of failed tables: complete, but without passwords (those here are made up)."""

from __future__ import annotations

from lakeferry.operators.manifest import describe_error


def test_error_text_is_whole_and_masked():
    url = "jdbc:mysql://app:s3cr3t-a@db1/x?user=app&password=s3cr3t-b&ssl=true"
    text = describe_error(ValueError(f"cannot connect\n{url}\n" + "detail " * 200 + "s3cr3t-c"), secrets=("s3cr3t-c",))
    assert "s3cr3t" not in text
    assert text.startswith("ValueError: cannot connect\n") and "ssl=true" in text and text.count("detail") == 200
