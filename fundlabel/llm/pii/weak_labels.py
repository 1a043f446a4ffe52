"""Generate weakly labelled training passages from an unannotated corpus.

Two kinds of passage are built from a bounded sample. Real passages, preferably around unusual tokens, are labelled
with the PII patterns, which teaches the model what non-PII text looks like in this corpus. Synthetic passages have a
surrogate inserted: either fake PII, including formats that the patterns miss, or a hard negative. The passages are
used only for training; source documents are not modified.
"""

import re
import string
from collections.abc import Iterator
from itertools import permutations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from fundlabel.llm.pii.passages import PASSAGE_SCHEMA, passages_to_batch
from fundlabel.llm.pii.patterns import Span, extract_digits, find_patterns, passes_luhn
from fundlabel.llm.pii.segments import (
    GIVEN_NAMES,
    NAME_CUES,
    SECRET_CUES,
    TITLES,
    Tokens,
)
from fundlabel.llm.samples import SampleSize, sample_texts_per_label
from fundlabel.runtime import materialize

# Surrogate templates by PII kind, as (cue prefixes, value templates). In both, # is a digit, ^ an uppercase letter,
# ~ a hex digit, ? a letter, & an alphanumeric, * an alphanumeric or special character, and {name} one of the named
# placeholders below. If a cue ends with an opening quote, the closing quote is added after the value.
_PII_TEMPLATES = {
    "email": (
        ["", "", "mail ", "e-mail: ", "write to ", "contact "],
        [
            "{word}@{word}.{domain}",
            "{word}.{word}@{word}.{domain}",
            "{word}_{word}##@{word}-{word}.{domain}",
            "{word}.##@{word}#.{word}.{domain}",
            "{word} [at] {word} [dot] {domain}",
            "{word} (at) {word} (dot) {domain}",
            "{word}(at){word}.{domain}",
            "{word}[at]{word}.{domain}",
            "{word} at {word} dot {domain}",
        ],
    ),
    "ip": (
        ["", "", "from ", "host ", "IP: "],
        [
            "{octet}.{octet}.{octet}.{octet}",
            "2001:db8:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
            "fe80::~~~~:~~~~:~~~~:~~~~",
        ],
    ),
    "card": (
        ["", "", "card ", "card number: ", "paid with "],
        [
            "4###############",
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
            "3##############",
        ],
    ),
    "phone": (
        ["", "call ", "phone: ", "Tel. ", "mobile ", "fax "],
        [
            "+# (###) ###-####",
            "+## ## #### ####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
        ],
    ),
    "person": (
        [
            "Dear ",
            "my name is ",
            "name: ",
            "signed by ",
            "Regards, ",
            "{Title}. ",
            "{Title} ",
        ],
        [
            "{Given} {Last}",
            "{First} {Last}",
            "{Word} {Word}",
            "{First} ^. {Last}",
            "{Given} {Word}-{Last}",
        ],
    ),
    "address": (
        ["", "", "lives at ", "address: ", "ship to "],
        [
            "{house} {Word} {Road}",
            "{house} {Word} {Word} {Road}",
            "{house} rue {Word}",
            "Calle {Word} {house}",
        ],
    ),
    "national_id": (
        ["", "SSN ", "SSN: ", "ID number "],
        ["###-##-####", "^^ ## ## ## ^"],
    ),
    "iban": (
        ["", "IBAN ", "IBAN: ", "account "],
        [
            "{country}## #### #### #### #### ##",
            "{country}## ^^^^ #### #### #### ##",
            "{country}####################",
        ],
    ),
    "secret": (
        ['{key} = "', '{key}: "', "{key}='", "{key}=", "{key}: ", "Bearer "],
        [
            "#" + "~" * 31,
            "#" + "~" * 39,
            "#" + "~" * 63,
            "???#" * 3,
            "???#" * 6,
            "???#" * 10,
            "^^^#" * 5,
        ],
    ),
}
_FULL_NAME_TEMPLATES = ["{First} {Last}"] * 5 + [
    "{Given} {Last}",
    "{Given} {Word}",
    "{GIVEN} {WORD}",
    "{First} {Prefix}{Last}",
]
_SINGLE_NAME_TEMPLATES = [
    "{Given}",
    "{First}",
    "{Last}",
    "{Prefix}{Last}",
    "{Word}",
    "{WORD}",
    "{WORD} {WORD}",
]
_JWT_TEMPLATES = [
    f"eyJ{'&' * 25}.eyJ{'&' * 40}.{'&' * 20}-{'&' * 12}_{'&' * 9}",
    f"eyJ{'&' * 17}.eyJ{'&' * 24}.{'&' * 43}",
]
_GROUPED_SECRET_TEMPLATES = [
    "-".join("~" * length for length in (8, 4, 4, 4, 12)),
    *[
        "{word}-##########-" + "&" * 24,
        "{word}_{word}_" + "&" * 24,
        "??-" + "&" * 32,
        "&&&&-&&&&-&&&&-&&&&",
    ],
    *(
        "-".join(groups)
        for groups in permutations(["{word}", "####", "######", "????????"])
        if groups[0] != "######"
    ),
    *[
        "{word}-{word}-{word}-##",
        f"{'&' * 13}/{'&' * 7}+{'&' * 18}=",
        "{Word}#!{word}",
        "{word}@{word}.{word}/&&&&&&",
    ],
]
# Non-PII text that resembles PII.
_HARD_NEGATIVE_TEMPLATES = [
    *[
        "#",
        "##",
        "###",
        "19##",
        "#####",
        "#,###",
        "#,###,###",
        "##.##",
        "$##.##",
        "##%",
        "#.#",
        "#.##.#",
        "v#.#.#",
    ],
    *[
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/1#/20##",
        "1#:##",
        "1#:##:##",
        "19##-20##",
        "pages ##-###",
        "Chapter ##",
    ],
    *[
        "order ########",
        "##########",
        "ISBN 978-#-###-#####-#",
        "################",
        "#### #### #### ####",
    ],
    *[
        "~" * 18,
        " ".join(["~" * 12] * 3),
        "~~~~~~~~ " + "~" * 24,
        "commit " + "~" * 40,
        "md5: " + "~" * 32,
    ],
    *[
        "## {Word} {Word}",
        "@{word}",
        "{word}##",
        '{word} = "{word}#"',
        "{word}=##",
        "at {word} dot",
    ],
    *[
        "https://{word}.{domain}/{word}/{word}=#####",
        "www.{word}.{domain}/20##/{word}",
        "{word}_#({word}, #.##)",
    ],
]
_NOISE_TEMPLATES = [
    "#",
    "##",
    "###",
    "#.#",
    "##,",
    "(#)",
    "^#",
    "?##",
    "#-#",
    "{word}",
    "{word}#",
]
_HEADING_TEMPLATES = [
    *[
        "\n{Word} {Word}\n",
        "\n{Word} {Word} {Word}\n",
        "the {Word} {Word}",
        "{Word} {Thing}",
        "{Last} {Thing}",
    ],
    *[
        "{Thing} {Thing}",
        "{Thing} {Thing} {Thing}",
        "{Thing} {Word}",
        "{Word} {Word}",
        "{word}. {Word}",
    ],
]
# Stem + suffix combinations teach the model to distinguish the spelling of ordinary words from that of names.
_TERM_TEMPLATES = [
    "{Stem}{ending} {Stem}{ending}",
    "{Stem}{ending} {Thing}",
    "{Thing} {Stem}{ending}",
]
_FIELD_TEMPLATES = [
    *[
        "name: {Thing}",
        "name: {Word}",
        "name = {word}",
        "Dear {Role}",
        "Dear {Role},",
        "Dear {Thing} {Role}",
    ],
    *[
        "key: {word}",
        "key = {word}",
        "key={word}",
        'key: "{word}"',
        "key: {blank}",
        "{key}: {blank}",
        "{key}={blank}",
    ],
]
_NON_PII_WORD_TEMPLATES = [
    *[
        "{WORD} {WORD}",
        "{WORD} {WORD} {WORD}",
        "{Word} {WORD}",
        "{word}={word}{word}",
        "{word}: {word}",
    ],
    *[
        "{cue} {word}",
        "the {cue} {word}",
        "{cue} is {word}",
        "{cue}, {word}",
        '{word} = "{word}"',
    ],
]
_SPECIAL_CHARS = "!#$%&()*+-./=?@^_~"
_COMMON_NOUNS = (
    "Account Agreement Annual Bank Board Center Chapter City College Commons Company Council Court Data Default "
    "Department Design Edition Foundation Free General Group Guide Health History House Index Institute Island "
    "Library License Manager Market Model Museum National Network New North Office Open Park Policy Press Privacy "
    "Product Project Public Report Research Reserved Review Rights River School Science Server Service Settings "
    "Software Source South States Summary Support System Table Terms The This United University Version World"
).split()
_WORD_SUFFIXES = "age al ance ant ary ate ed ence ent ery es ful ic ics ing ion ism ity ive ly ment ness ous ts ure".split()
_PLACEHOLDER_VALUES = {
    "Given": [name.capitalize() for name in GIVEN_NAMES],
    "GIVEN": [name.upper() for name in GIVEN_NAMES],
    "Role": "All Applicant Client Colleagues Customer Editor Friends Guest Madam Member Reader Sir Team User".split(),
    "Thing": _COMMON_NOUNS,
    "Stem": [noun[:length] for noun in _COMMON_NOUNS for length in (3, 4, 5)],
    "ending": _WORD_SUFFIXES,
    "mark": list(_SPECIAL_CHARS),
    "blank": "default empty false none null required string true value".split(),
    "Prefix": ["De", "Mac", "Mc", "O'"],
    "cue": [*NAME_CUES, *SECRET_CUES],
    "Title": [title.capitalize() for title in TITLES],
    "Road": ["Avenue", "Boulevard", "Drive", "Lane", "Road", "St", "Street"],
    "country": ["DE", "ES", "FR", "GB", "IT", "NL", "PT"],
    "domain": ["com", "de", "edu", "es", "fr", "io", "net", "org"],
    "key": ["access_key", "api_key", "apikey", "passwd", "password", "secret", "token"],
    "house": [str(number) for number in [*range(1, 120), *range(120, 2_000, 23)]],
    "octet": [str(number) for number in range(256)],
}
# Synthetic names are spliced from two of these, so the model learns spelling patterns instead of memorizing names.
_NAME_PARTS = {
    "First": (
        "Aaron Abdul Adam Aisha Akira Amanda Andrea Andrew Angela Anthony Arjun Barbara Brian Camille Catherine Chloe "
        "Daniel Deborah Dennis Diego Dmitri Edward Emily Eric Felix Gabriel George Giulia Hannah Helen Henry Hiroshi "
        "Ingrid Isabel Ivan Jacob Jennifer Jessica Jin Joshua Karen Kenneth Lars Li Margaret Mark Matthew Mei Miguel "
        "Nancy Natalia Nicole Oliver Omar Patricia Rachel Rahul Richard Ryan Sandra Stefan Steven Timothy Victor Xin"
    ).split(),
    "Last": (
        "Adams Ali Anderson Baker Becker Bernard Brown Campbell Carter Chen Clark Cohen Cooper Costa Davis Dubois "
        "Evans Fernandez Ferrari Fischer Garcia Gonzalez Gupta Hansen Harris Hoffmann Huang Ivanov Jackson Johnson "
        "Jones Kelly Khan Kim Kowalski Kumar Larsen Lee Lewis Liu Lopez Martin Meyer Moore Morgan Murphy Nakamura "
        "Nguyen Novak Okafor Parker Patel Pereira Roberts Rossi Santos Schmidt Singh Tanaka Taylor Walker Wang Wright"
    ).split(),
}
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "?": string.ascii_letters,
    "&": string.ascii_letters + string.digits,
    "*": string.ascii_letters + 2 * string.digits + 2 * _SPECIAL_CHARS,
}
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}|[#^~?&*]")
# Surrogate distribution, as (sampling weight, PII kind or None for a hard negative, cue prefixes, value templates).
_SURROGATE_SPECS = [
    *((3.6, kind, *spec) for kind, spec in _PII_TEMPLATES.items()),
    (13, "person", [""], _FULL_NAME_TEMPLATES),
    (
        4,
        "person",
        ["my name is ", "signed by ", "Regards, ", "{Title}. ", "{Title} "],
        _SINGLE_NAME_TEMPLATES,
    ),
    (1, "person", ["Dear ", "name: ", ""], ["{Given}"]),
    (
        3,
        "secret",
        _PII_TEMPLATES["secret"][0][:-1],
        ["{word}{word}", "{word}" * 3, "?" * 16],
    ),
    (
        8,
        "secret",
        _PII_TEMPLATES["secret"][0],
        [pair * n for pair in ("**", "**", "&{mark}") for n in (4, 6, 8, 10, 14)],
    ),
    (2, "secret", _PII_TEMPLATES["secret"][0], _JWT_TEMPLATES),
    (5, "secret", _PII_TEMPLATES["secret"][0], _GROUPED_SECRET_TEMPLATES),
    (
        2,
        None,
        _PII_TEMPLATES["ip"][0],
        [
            "9##.{octet}.{octet}.{octet}",
            "{octet}.{octet}.{octet}.3##",
            "{octet}.4##.#.##",
        ],
    ),
    (
        1,
        None,
        [""],
        [
            " ".join([word] * 7)
            for word in ("at", "dot", "com", "at dot", "Dear", "Road", "Hello")
        ],
    ),
    (20, None, [""], _HARD_NEGATIVE_TEMPLATES),
    (8, None, [""], _HEADING_TEMPLATES),
    (5, None, [""], _TERM_TEMPLATES),
    (5, None, [""], _FIELD_TEMPLATES),
    (5, None, [""], _NON_PII_WORD_TEMPLATES),
]
_NOISE_RATE = 0.04
_FALLBACK_WORDS = "we sent the report to our team and it was read in time for a short talk with them".split()
_CONTEXT_WORDS = 3
_CONTEXT_LENGTH = 100


def build_weak_labels(
    docs: DataFrame,
    sample_size: SampleSize,
    real_per_doc: int,
    n_surrogates: int,
    key_col: str,
    text_col: str,
    seed: int,
) -> DataFrame:
    """Generate short (text, spans) training passages on the executors from a sample bounded by ``sample_size``."""
    sample_df = materialize(
        sample_texts_per_label(docs, None, sample_size, key_col, text_col, seed).select(
            "draw", "text"
        )
    )
    surrogates_per_doc = -(-n_surrogates // max(sample_df.count(), 1))

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeded_texts = zip(
                batch["text"].to_pylist(), map(Random, batch["draw"].to_pylist())
            )
            yield passages_to_batch(
                passage
                for text, rng in seeded_texts
                for passage in generate_passages(
                    text, real_per_doc, surrogates_per_doc, rng
                )
            )

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    # Materialize so that generation and downstream segmentation run in separate tasks. Otherwise Spark starts two
    # Python workers per core and keeps them alive indefinitely.
    return materialize(
        sample_df.repartition(min(parallelism, 16)).mapInArrow(
            label_partition, PASSAGE_SCHEMA
        )
    )


def generate_passages(
    text: str, n_real: int, n_surrogates: int, rng: Random
) -> list[tuple[str, list[Span]]]:
    return [
        *_sample_real_passages(text, n_real, rng),
        *_generate_surrogate_passages(text, n_surrogates, rng),
    ]


def _sample_real_passages(
    text: str, count: int, rng: Random
) -> Iterator[tuple[str, list[Span]]]:
    """Sample up to ``count`` passages from the text and label them with the PII patterns.

    Passages with a likely name or secret, or with seven or more digits not matched by any pattern, are skipped
    because their true labels are unknown.
    """
    tokens = Tokens(pa.array([text]))
    unusual_starts = (tokens.starts[tokens.unusual()] - tokens.text_starts[0]).tolist()
    likely_pii_starts = tokens.starts[tokens.announced()] - tokens.text_starts[0]
    matches = find_patterns(text)
    for start in (
        rng.sample(unusual_starts, min(len(unusual_starts), count))
        or [rng.randint(0, len(text))][:count]
    ):
        end = anchor = start
        for _ in range(_CONTEXT_WORDS + 1):
            start = text.rfind(" ", 0, max(start - 1, 0)) + 1
            end = (
                next_space
                if (next_space := text.find(" ", end + 1)) >= 0
                else len(text)
            )
        start, end = max(start, anchor - _CONTEXT_LENGTH), min(
            end, anchor + _CONTEXT_LENGTH
        )
        if ((likely_pii_starts >= start) & (likely_pii_starts < end)).any():
            continue
        spans = sorted(
            (
                (kind, lo - start, hi - start)
                for kind, lo, hi in matches
                if lo < end and hi > start
            ),
            key=_span_start,
        )
        passage = text[start:end]
        n_unmatched_digits = len(extract_digits(passage)) - sum(
            len(extract_digits(passage[lo:hi])) for _, lo, hi in spans
        )
        if n_unmatched_digits < 7 and all(
            0 <= lo and hi <= len(passage) for _, lo, hi in spans
        ):
            yield passage, spans


def _span_start(span: Span) -> int:
    return span[1]


def _generate_surrogate_passages(
    text: str, count: int, rng: Random
) -> Iterator[tuple[str, list[Span]]]:
    context_words = [
        word
        for word in text.split()
        if len(word) < 20 and not re.search(r"[0-9@]", word)
    ]
    if len(set(context_words)) < len(_FALLBACK_WORDS):
        context_words += _FALLBACK_WORDS
    ascii_words = [
        word.lower()
        for word in context_words
        if len(word) > 2 and word.isascii() and word.isalpha()
    ] or _FALLBACK_WORDS
    placeholder_values = _PLACEHOLDER_VALUES | {
        "word": ascii_words,
        "Word": [word.capitalize() for word in ascii_words],
    }
    placeholder_values["WORD"] = [word.upper() for word in ascii_words]

    def fill_placeholder(placeholder: re.Match) -> str:
        if placeholder[1] in _NAME_PARTS:
            prefix_name, suffix_name = rng.choices(_NAME_PARTS[placeholder[1]], k=2)
            spliced = (
                prefix_name[: rng.randint(2, 4)]
                + suffix_name[rng.randrange(1, len(suffix_name)) :][: rng.randint(1, 5)]
            )
            return rng.choice([prefix_name, spliced, spliced, spliced[1:].capitalize()])
        return rng.choice(
            placeholder_values[placeholder[1]]
            if placeholder[1]
            else _ALPHABETS[placeholder[0]]
        )

    def render_template(template: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(fill_placeholder, template)

    for _ in range(count):
        kind, cue, template = _sample_template(rng)
        cue = render_template(cue)
        value = render_template(template)
        while (
            template.count("#") >= 13
            and kind in ("card", None)
            and passes_luhn(extract_digits(value)) != (kind == "card")
        ):
            value = render_template(template)
        pos = rng.randrange(len(context_words))
        prefix = " ".join(
            [*context_words[max(pos - rng.randint(0, _CONTEXT_WORDS), 0) : pos], cue]
        )
        terminator = (
            cue[-1]
            if cue.endswith(("'", '"'))
            else rng.choice(["", "", "", ",", ".", "!", ")"])
        )
        suffix = " ".join(
            [terminator, *context_words[pos : pos + rng.randint(0, _CONTEXT_WORDS)]]
        )
        yield prefix + value + suffix, (
            [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )


def _sample_template(rng: Random) -> tuple[str | None, str, str]:
    """Sample a (PII kind, cue, template) tuple. The kind is None for a hard negative."""
    if rng.random() < _NOISE_RATE:
        return (
            None,
            "",
            " ".join(rng.choices(rng.sample(_NOISE_TEMPLATES, 2), k=rng.randint(3, 9))),
        )
    ((_, kind, cues, templates),) = rng.choices(
        _SURROGATE_SPECS, [weight for weight, *_ in _SURROGATE_SPECS]
    )
    return kind, rng.choice(cues), rng.choice(templates)
