"""Transducers that normalize common obfuscations of addresses and numbers while tracking source character offsets."""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII look-alikes.
HOMOGLYPHS = dict(
    zip(
        "АВЕКМНОРСТХаеорсухѕіј" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορ" "‐‑‒–—−。",
        "ABEKMHOPCTXaeopcyxsij" "ABEZHIKMNOPTYXaivop" "------.",
        strict=True,
    )
)

# The words for 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}

DOT_WORDS = "dot|punkt|point|punto"
AT_WORDS = "at|arobase|arroba"

# Generic top-level domains (TLDs). Any two-letter label is also accepted as a possible country code.
GENERIC_SUFFIXES = set(
    "app biz com dev edu email example gov info invalid mil name net online org test xyz".split()
)
# Words that commonly follow "at" or "dot" in prose and should not be treated as hostname labels.
PROSE_LABELS = set(
    "a an any as each every her his if is its my of on or our that the their this to your".split()
)
# Words that commonly precede "at" in prose and should not be treated as the local part of an email address.
PROSE_BEFORE_AT = set(
    "account apply are available buy details docs download find found free her here him information is it live look "
    "looks me more now on online order out page read register see shop site them today up us was website work works "
    "you".split()
)

_ESCAPE_PATTERN = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus|nbsp);|%40"
)
_UNUSUAL_CHAR_PATTERN = re.compile(r"[^\x00-\x9F\xC0-\xFF]")
_BRACKETED_SYMBOL_PATTERN = re.compile(
    rf"[\[({{<]\s*(?:(?P<dot>{DOT_WORDS}|\.)|{AT_WORDS}|@)\s*[\])}}>]\s*", re.IGNORECASE
)
_DIGIT_WORD_PATTERN = rf"(?:{'|'.join(DIGIT_WORDS)})\b"
_DIGIT_RUN_PATTERN = re.compile(
    rf"\b(?:plus )?{_DIGIT_WORD_PATTERN}(?:(?:[ .-]|, | (?:{DOT_WORDS}) ){_DIGIT_WORD_PATTERN})+|\bplus (?=[0-9])"
)
_DIGIT_RUN_PART_PATTERN = re.compile(
    rf"(plus) |({_DIGIT_WORD_PATTERN})(?:(?:[ -]|, )(?={_DIGIT_WORD_PATTERN}))?"
)
_SPELLED_DOT_PATTERN = re.compile(rf"\s(?:{DOT_WORDS})\s+(?=[a-z0-9])")
_SPELLED_AT_PATTERN = re.compile(rf"\s(?:{AT_WORDS}|(?P<sign>@))\s+")
# "point" is excluded because it follows "at" in too many English sentences.
_LABEL_SEPARATOR_PATTERN = re.compile(r"\.|\s+(?:dot|punkt|punto)\s+")
_SPELLED_HOST_PATTERN = re.compile(
    rf"[a-z0-9-]+(?:(?:{_LABEL_SEPARATOR_PATTERN.pattern})[a-z0-9-]+)+"
)
_PORT_OR_PATH_PATTERN = re.compile(r":[0-9]|/")
_LAST_WORD_PATTERN = re.compile(r"[\w.+-]*\Z")
_MAX_LOCAL_PART_LENGTH = 64
# Source code identifiers also contain "_at_", so require an obfuscated dot after it.
_UNDERSCORED_HOST_PATTERN = re.compile(
    r"_at_[a-z0-9-]+(?:_dot_[a-z0-9-]+)+", re.IGNORECASE
)
_UNDERSCORED_SYMBOL_PATTERN = re.compile(r"_(?:(?P<dot>dot)|at)_", re.IGNORECASE)


class RewrittenText:
    """Text with a transducer's edits applied, plus a mapping back to offsets in the source text."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._starts: list[int] = []
        self._edits: list[tuple[int, int, int]] = []
        parts, source_offset, output_offset = [], 0, 0
        for start, end, replacement in edits:
            parts += [source[source_offset:start], replacement]
            self._starts.append(output_offset + start - source_offset)
            source_offset = end
            output_offset = self._starts[-1] + len(replacement)
            self._edits.append((start, end, output_offset))
        self.text = "".join([*parts, source[source_offset:]])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the rewritten text to the corresponding span of the source text."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        if n_preceding_edits := bisect_right(self._starts, position):
            start, end, output_end = self._edits[n_preceding_edits - 1]
            if position < output_end:
                return start, end
            position += end - output_end
        return position, position + 1


def escaped_characters(text: str) -> Iterator[Edit]:
    """Decode HTML and URL escapes: ``name&#64;host&period;org`` and ``name%40host.org`` become ``name@host.org``."""
    for match in _ESCAPE_PATTERN.finditer(text):
        yield *match.span(), "@" if match[0] == "%40" else html.unescape(match[0])


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalize look-alike, full-width and styled characters to ASCII, and remove invisible characters."""
    for match in _UNUSUAL_CHAR_PATTERN.finditer(text):
        character = match[0]
        normalized = HOMOGLYPHS.get(character) or unicodedata.normalize(
            "NFKC", character
        )
        if unicodedata.category(character) == "Cf":
            normalized = ""
        elif character.isdecimal():
            normalized = str(int(character))
        if normalized.isascii():
            yield *match.span(), normalized


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Rewrite ``name [at] host (dot) org`` as ``name@host.org``."""
    for start, match in _iter_matches_with_leading_space(
        _BRACKETED_SYMBOL_PATTERN, text
    ):
        yield start, match.end(), "." if match["dot"] else "@"


def underscored_signs(text: str) -> Iterator[Edit]:
    """Rewrite ``name_at_host_dot_org`` as ``name@host.org``."""
    for host_match in _UNDERSCORED_HOST_PATTERN.finditer(text):
        for symbol_match in _UNDERSCORED_SYMBOL_PATTERN.finditer(
            text, *host_match.span()
        ):
            yield *symbol_match.span(), "." if symbol_match["dot"] else "@"


def spelled_digits(text: str) -> Iterator[Edit]:
    """Rewrite ``plus four nine`` as ``+49``. An isolated digit word is treated as prose and left unchanged."""
    text = _lower_preserving_offsets(text)
    for run in _DIGIT_RUN_PATTERN.finditer(text):
        for part in _DIGIT_RUN_PART_PATTERN.finditer(text, *run.span()):
            yield *part.span(), "+" if part[1] else DIGIT_WORDS[part[2]]


def spoken_at(text: str) -> Iterator[Edit]:
    """Rewrite ``name at host dot org`` as ``name@host dot org``, unless the words around "at" look like prose."""
    text = _lower_preserving_offsets(text)
    for start, at_match in _iter_matches_with_leading_space(_SPELLED_AT_PATTERN, text):
        if (
            host_match := _SPELLED_HOST_PATTERN.match(text, at_match.end())
        ) and _is_host(_LABEL_SEPARATOR_PATTERN.split(host_match[0])):
            local_part = _LAST_WORD_PATTERN.search(
                text, max(0, start - _MAX_LOCAL_PART_LENGTH), start
            )[0]
            if at_match["sign"] or not (
                local_part in PROSE_BEFORE_AT
                or _is_website_reference(local_part, host_match)
            ):
                yield start, at_match.end(), "@"


def spoken_dots(text: str) -> Iterator[Edit]:
    """Rewrite ``host dot org`` as ``host.org``."""
    return (
        (start, match.end(), ".")
        for start, match in _iter_matches_with_leading_space(
            _SPELLED_DOT_PATTERN, _lower_preserving_offsets(text)
        )
    )


TRANSDUCERS: tuple[Transducer, ...] = (
    escaped_characters,
    homoglyphs,
    bracketed_signs,
    underscored_signs,
    spelled_digits,
    spoken_at,
    spoken_dots,
)


def _iter_matches_with_leading_space(
    pattern: re.Pattern, text: str
) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(start of leading whitespace, match)``. Matching the whitespace run in the regex would be quadratic."""
    previous_end = 0
    for match in pattern.finditer(text):
        yield previous_end + len(text[previous_end : match.start()].rstrip()), match
        previous_end = match.end()


def _is_host(labels: list[str]) -> bool:
    has_tld = labels[-1] in GENERIC_SUFFIXES or (
        len(labels[-1]) == 2 and labels[-1].isalpha()
    )
    return has_tld and PROSE_LABELS.isdisjoint((labels[0], labels[-1]))


def _is_website_reference(preceding_word: str, host_match: re.Match) -> bool:
    """Whether this is like "published at example.org", or names a web page."""
    is_participle = (
        len(preceding_word) > 5
        and preceding_word.isalpha()
        and preceding_word.endswith(("ed", "ing"))
        and " " not in host_match[0]
    )
    return (
        is_participle
        or host_match[0].startswith("www")
        or bool(_PORT_OR_PATH_PATTERN.match(host_match.string, host_match.end()))
    )


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase without shifting offsets. The dotted capital I is the only character that would expand to two."""
    return text.replace("İ", "I").lower()
