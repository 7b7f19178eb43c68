"""Reads one mmCIF text, inside a task.

A regular expression cuts the text into pairs and loops. It checks the syntax of all of them, but passes over
runs of plain values, such as atom coordinates, without looking at single tokens. Only the pairs and loops
that hold a wanted tag are split into values.
"""

import re
from itertools import batched

from cifhouse.functions.texts import normalize_line_endings

_TOKEN_END = r"(?=[ \t\n])"
_AFTER_TOKEN_START = r"(?:(?<=[ \t\n].)|(?<=\n;.))"
_WHITESPACE_OR_COMMENTS = r"[ \t\n]*+(?:#.*+[ \t\n]*+)*+"
_TAG = r"_[^ \t\n]*+"
_LOOP = rf"(?i:loop_){_TOKEN_END}"
_HEADER = r"(?i:data_)[^ \t\n]*+"
_QUOTED = "|".join(
    rf"{quote}{_AFTER_TOKEN_START}.*?{quote}{_TOKEN_END}" for quote in "'\""
)
_TEXT_FIELD = r";(?<=\n;)(?s:.*?)\n;"
_UNQUOTED = rf"""(?![_'"]|(?<=\n);|{_LOOP}|{_HEADER})[^ \t\n]++"""
_VALUE = rf"(?>{_QUOTED}|{_TEXT_FIELD}|{_UNQUOTED})"
# Every tag and keyword holds an underscore, so whole tokens without these five characters are values.
_PLAIN_VALUES = r"""[^_'"#;]*[ \t\n]"""


def _compile(pattern: str) -> re.Pattern[bytes]:
    return re.compile(pattern.encode())


_PAIR_LOOP_OR_REST = _compile(
    rf"{_WHITESPACE_OR_COMMENTS}(?:({_TAG})({_WHITESPACE_OR_COMMENTS}{_VALUE})"
    rf"|{_LOOP}((?:{_WHITESPACE_OR_COMMENTS}{_TAG})++)((?:{_PLAIN_VALUES}|{_WHITESPACE_OR_COMMENTS}{_VALUE})*+)"
    r"|((?s:.*)))"
)
_NEXT_TOKEN = _compile(
    rf"{_WHITESPACE_OR_COMMENTS}(?:(?P<header>{_HEADER})|(?P<loop>{_LOOP})|(?P<tag>{_TAG})|(?P<value>{_VALUE})"
    r"""|(?P<open_quote>['"])|(?P<open_text_field>;)|(?P<end>))"""
)
_LOOP_TAG = _compile(rf"{_WHITESPACE_OR_COMMENTS}({_TAG})")
_ENCLOSED_OR_COMMENT = _compile(rf"({_QUOTED}|{_TEXT_FIELD}|#{_AFTER_TOKEN_START}.*)")
_WORD = _compile(r"[^ \t\n]+")


class MalformedTextError(ValueError):
    """Its message names the first fault that shows when a text is read from the top."""


def parse_tag_values(
    text: bytes, wanted: frozenset[bytes] | None = None
) -> dict[bytes, list[bytes]]:
    """The values of each wanted tag that a UTF-8 text holds; without `wanted`, of every tag.

    CRLF and CR are read as LF, so no value ever holds a CR.
    """
    text = b"\n%b\n" % normalize_line_endings(text)
    header = _next_token(text, 0)
    if header.lastgroup != "header":
        raise MalformedTextError("no_header")

    lists, seen, tag_count = {}, set(), 0
    for (
        pair_tag,
        pair_value,
        loop_tags,
        loop_values,
        rest,
    ) in _PAIR_LOOP_OR_REST.findall(text, header.end()):
        if rest:
            raise MalformedTextError(
                _describe_syntax_error(text, len(text) - len(rest), seen)
            )
        tags = [pair_tag] if pair_tag else _LOOP_TAG.findall(loop_tags)
        seen.update(tags)
        tag_count += len(tags)
        if len(seen) < tag_count:
            raise MalformedTextError("repeated_tag")
        if wanted is None or not wanted.isdisjoint(tags):
            values = _parse_values(pair_value or loop_values)
            for place, tag in enumerate(tags):
                if wanted is None or tag in wanted:
                    lists[tag] = values[place :: len(tags)]
    return lists


def _next_token(text: bytes, position: int) -> re.Match[bytes]:
    token = _NEXT_TOKEN.match(text, position)
    if token.lastgroup in ("open_quote", "open_text_field"):
        raise MalformedTextError(token.lastgroup)
    return token


def _describe_syntax_error(text: bytes, position: int, seen: set[bytes]) -> str:
    """Why the token at a position opens neither a pair nor a loop."""
    token = _next_token(text, position)
    if token.lastgroup == "header":
        return "second_block"
    if token.lastgroup == "value":
        return "value_without_tag"
    if token["tag"] in seen:
        return "repeated_tag"
    # What is lacking shows only at the following token, whose own fault would come first.
    _next_token(text, token.end())
    return "tag_without_value" if token.lastgroup == "tag" else "loop_without_tags"


def _parse_values(stretch: bytes) -> list[bytes]:
    """The values in a stretch of text that holds no tags or keywords."""
    # `split` is much faster, but would also cut at vertical tabs and form feeds.
    words = _WORD.findall if b"\v" in stretch or b"\f" in stretch else bytes.split
    first, *pieces = _ENCLOSED_OR_COMMENT.split(stretch + b"\n")
    values = words(first)
    for token, following in batched(pieces, 2):
        opener = token[:1]
        if opener == b";":
            values.append(
                b"\n".join(line.rstrip(b" \t") for line in token[1:-2].split(b"\n"))
            )
        elif opener != b"#":
            values.append(token[1:-1])
        values += words(following)
    return values
