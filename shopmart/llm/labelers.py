"""Candidate PII span detection for a single text, and the weak labelers that vote on each span.

A vote is 1 for PII, -1 for not PII, and 0 to abstain.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Span = tuple[int, int]


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common top-level domains, card issuer prefixes, country calling codes, access key
# prefixes, IBAN country codes, and given names.
_TOP_LEVEL_DOMAINS = _regex_alternation(
    "au br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk us"
)
_CARD_ISSUER_PREFIXES = _regex_alternation("2[2-7] 3[04-8] 4 5[1-5] 6011 62 65")
_CALLING_CODES = _regex_alternation(
    "1 7 2[07] 3[0-9] 4[0-9] 5[1-8] 6[0-6] 8[1246] 9[0-8]"
)
_KEY_PREFIXES = _regex_alternation(
    "AIza AKIA ASIA eyJ gh[opsu]_ glpat- sk- sk_live_ xox[abp]-"
)
_IBAN_COUNTRIES = _regex_alternation(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT RO SE TR"
)
_GIVEN_NAMES = _regex_alternation(
    "Ahmed Alice Anna Barbara Carlos Charles Daniel David Elizabeth Emily Emma Fatima Hans Ivan "
    "James Jane Jean Jennifer John Joseph Juan Julia Laura Linda Maria Marie Mary Michael Mohammed "
    "Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas William Yuki"
)

_NEGATIVE_CUES = re.compile(
    r"(?i)\b"
    + _regex_alternation(
        "build checksum commit hash invoice isbn order serial sku version"
    )
    + r"\b"
)
_CONTEXT_CHARS = 30
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DIGIT = re.compile("[0-9]")


def _extract_digits(span: str) -> list[int]:
    return [int(digit) for digit in _DIGIT.findall(span)]


def _make_span_finder(
    pattern: str, digits: range | None = None
) -> Callable[[str], Iterator[Span]]:
    compiled = re.compile(pattern)
    return lambda text: (
        match.span()
        for match in compiled.finditer(text)
        if digits is None or len(_DIGIT.findall(match[0])) in digits
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Yield leftmost email spans, scanning outwards from the @ to stay linear on long words."""
    last_end = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _MAILBOX_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield start, last_end


def _passes_luhn(span: str) -> bool:
    digits = _extract_digits(span)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_valid_octets(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_mod_97(span: str) -> bool:
    iban = span.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII type. If `certain` is set, passing `check` confirms a span.

    `layout` matches the typical format, `gazetteer` matches known values from the start of the
    span, and `cues` lists context keywords that typically precede it.
    """

    name: str
    find: Callable[[str], Iterator[Span]]
    cues: str
    layout: str | None = None
    check: Callable[[str], bool] | None = None
    gazetteer: str | None = None
    certain: bool = False
    needs_digit: bool = True


_PHONE_CUES = "call cell fax mobile phone tel tel[eé]fono? t[eé]l[eé]phone"
PII_TYPES = (
    PiiType(
        "email",
        _find_emails,
        cues="contact correo courriel e-?mail mail mailto",
        check=lambda span: True,
        gazetteer=rf"(?i).*\.{_TOP_LEVEL_DOMAINS}$",
        certain=True,
        needs_digit=False,
    ),
    PiiType(
        "ip",
        _make_span_finder(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        cues="address client host ip server",
        check=_has_valid_octets,
        certain=True,
    ),
    PiiType(
        "card",
        _make_span_finder(r"[0-9](?:[\x20-]?[0-9])++", digits=range(12, 20)),
        cues="amex card carte kreditkarte mastercard tarjeta visa",
        check=_passes_luhn,
        gazetteer=_CARD_ISSUER_PREFIXES,
        certain=True,
    ),
    PiiType(
        "phone",
        _make_span_finder(r"\+[0-9][\x20().0-9-]+[0-9]", digits=range(7, 18)),
        cues=_PHONE_CUES,
        check=lambda span: 9 <= len(_extract_digits(span)) <= 15,
        gazetteer=rf"\+{_CALLING_CODES}",
        certain=True,
    ),
    PiiType(
        "local_phone",
        _make_span_finder(
            r"(?<![0-9+][ .-])(?<![0-9+])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8})++",
            range(9, 12),
        ),
        cues=_PHONE_CUES,
        layout=r"(\([0-9]{3}\) |[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9]( [0-9]{2}){4}",
    ),
    PiiType(
        "national_id",
        _make_span_finder(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        cues="security ssn tax",
        check=lambda span: not re.match(r"000|666|9|....00|.*0000$", span),
    ),
    PiiType(
        "iban",
        _make_span_finder(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
        cues="account compte cuenta iban konto",
        check=_passes_mod_97,
        gazetteer=_IBAN_COUNTRIES,
    ),
    PiiType(
        "secret",
        _make_span_finder(r"[A-Za-z0-9_-]{20,}", digits=range(1, 1 << 31)),
        cues="api_?key bearer key password passwort secret token",
        layout=rf"{_KEY_PREFIXES}.*",
    ),
    PiiType(
        "name",
        _make_span_finder(r"[A-Z](?!(?:ear|ello|rs?|s|rof) )[a-z]++ [A-Z][a-z]++"),
        cues="dear dr frau herr madame monsieur mr mrs ms name prof señora?",
        gazetteer=rf"{_GIVEN_NAMES} ",
        needs_digit=False,
    ),
)


def _layout_vote(kind: PiiType, before: str, span: str, after: str) -> int:
    return int(bool(kind.layout and re.fullmatch(kind.layout, span)))


def _check_vote(kind: PiiType, before: str, span: str, after: str) -> int:
    return 0 if kind.check is None else 1 if kind.check(span) else -1


def _gazetteer_vote(kind: PiiType, before: str, span: str, after: str) -> int:
    return 0 if kind.gazetteer is None else 1 if re.match(kind.gazetteer, span) else -1


def _cue_vote(kind: PiiType, before: str, span: str, after: str) -> int:
    cue_match = re.search(rf"(?i)\W{_regex_alternation(kind.cues)}\b", before)
    return 1 if cue_match else -1 if _NEGATIVE_CUES.search(before) else 0


def _boundary_vote(kind: PiiType, before: str, span: str, after: str) -> int:
    return -1 if before[-1:].isalnum() or after.isalnum() else 0


LABELERS = {
    "layout": _layout_vote,
    "check": _check_vote,
    "gazetteer": _gazetteer_vote,
    "cue": _cue_vote,
    "boundary": _boundary_vote,
}

# Features passed to the span classifier in addition to the votes.
FEATURES = {
    "long": lambda before, span, after: len(span) >= 16,
    "grouped": lambda before, span, after: " " in span or "-" in span,
    "assigned": lambda before, span, after: before.rstrip(" \"'").endswith((":", "=")),
    "quoted": lambda before, span, after: after in ('"', "'"),
}


def find_candidates(text: str) -> list[dict]:
    """Return candidate spans with `start`, `kind` index, `end`, `certain`, `votes` and `features`.

    Uncertain candidates that are fully covered by `certain` spans are dropped.
    """
    has_digit = _DIGIT.search(text)
    candidates = []
    uncovered = bytearray(b"\1") * len(text)
    for kind_idx, kind in enumerate(PII_TYPES):
        for start, end in kind.find(text) if has_digit or not kind.needs_digit else ():
            before = text[max(start - _CONTEXT_CHARS, 0) : start].rjust(_CONTEXT_CHARS)
            context = (before, text[start:end], text[end : end + 1])
            votes = {
                name: labeler(kind, *context) for name, labeler in LABELERS.items()
            }
            is_certain = kind.certain and votes["check"] == 1
            if is_certain:
                uncovered[start:end] = bytes(end - start)
            candidates.append(
                {
                    "start": start,
                    "kind": kind_idx,
                    "end": end,
                    "certain": is_certain,
                    "votes": list(votes.values()),
                    "features": [
                        int(feature(*context)) for feature in FEATURES.values()
                    ],
                }
            )
    candidates.sort(key=lambda span: (span["start"], span["kind"]))
    return [
        s for s in candidates if s["certain"] or 1 in uncovered[s["start"] : s["end"]]
    ]
