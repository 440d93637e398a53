"""Generate training examples for an unlabelled corpus by injecting synthetic PII mentions into its passages."""

import random
import re
import string
from collections.abc import Sequence
from itertools import batched, chain

from cartcast.llm.personal_patterns import Span

Example = tuple[str, list[Span]]

# Context cues that commonly precede each kind of PII.
CUES = {
    "name": (
        "Dear ",
        "Hello ",
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Herr ",
        "Frau ",
        "Madame ",
        "Monsieur ",
        "Señor ",
        "Señora ",
        "my name is ",
        "Name: ",
        "Author: ",
        "written by ",
        "signed by ",
        "contact ",
        "Regards, ",
        "Sincerely, ",
    ),
    "account": (
        "username: ",
        "username=",
        "user: ",
        "user=",
        "login: ",
        "login=",
        "account: ",
        "logged in as ",
    ),
    "secret": (
        "password=",
        "password: ",
        "password is ",
        "passwd=",
        "pwd=",
        "token=",
        "token: ",
        'token = "',
        "secret=",
        "secret: ",
        'secret = "',
        "api_key=",
        "api_key: ",
        'api_key = "',
        "Bearer ",
    ),
}
# Hard negatives: similar wording that contains no PII.
NEGATIVE_PHRASES = (
    "the password is wrong",
    "a token of thanks",
    "the secret is out",
    "her name is on the list",
    "contact us",
    "written by hand",
    "the user may log in",
    "dear to us",
    "size=12",
    'mode = "fast"',
    "note: see below",
    "Version 2.0",
    "Creative Commons",
    "General Public License",
    "MIT",
    "CC BY-SA 4.0",
)
# Well-known API key formats as (prefix, suffix alphabet, suffix length).
API_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ghp_", string.ascii_letters + string.digits, 36),
    ("sk_live_", string.ascii_letters + string.digits, 24),
)

_PASSAGE_WORDS = 50
_MAX_PASSAGE_USES = 4
_LONG_RUN_INTERVAL = 20
# Short names are common, and the hardest to distinguish from ordinary words.
_NAME_SYLLABLES = (1, 1, 2, 2, 2, 3, 3, 4, 5, 6, 7)
_CUE_PATTERN = re.compile(
    "|".join(
        rf"\b{re.escape(cue)}"
        for cue in chain(*CUES.values(), (prefix for prefix, _, _ in API_KEY_FORMATS))
    ),
    re.I,
)


def generate_synthetic_examples(
    texts: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Return ``n_examples`` passages from ``texts`` with synthetic phrases injected, along with their PII spans.

    Names and accounts are repeated without their cue, and so are non-PII words of the same shape,
    so only a skip edge to a cued mention can distinguish them. Some examples repeat a word
    throughout the passage to mimic the subject of a long document.
    """
    rng = random.Random(seed)
    # Lines with a cue may contain real PII, so they must not be used as negative examples.
    lines = (
        line
        for text in texts
        for line in text.splitlines()
        if not _CUE_PATTERN.search(line)
    )
    passages = [
        words for line in lines for words in batched(line.split(), _PASSAGE_WORDS)
    ]
    rng.shuffle(passages)
    passages *= _MAX_PASSAGE_USES
    examples = []
    for index in range(n_examples):
        words = passages[index] if index < len(passages) else _generate_passage(rng)
        phrases = [[(word, None)] for word in words]
        if index % _LONG_RUN_INTERVAL == 0:
            positions = range(len(words), -1, -rng.randint(2, 4))
            for position, phrase in zip(
                positions,
                reversed(_generate_phrases(rng, len(positions) - 1)),
                strict=False,
            ):
                phrases.insert(position, phrase)
        for _ in range(rng.randint(0, 2)):
            for phrase in _generate_phrases(rng, rng.randint(0, 3)):
                phrases.insert(rng.randint(0, len(phrases)), phrase)
        examples.append(_render_example(phrases))
    return examples


def _generate_phrases(
    rng: random.Random, n_repeats: int
) -> list[list[tuple[str, str | None]]]:
    """Generate phrases for one synthetic entity or negative example, each as a list of (text, kind) segments."""
    kind = rng.choice(
        ["name"] * 5 + ["account"] * 2 + ["secret"] * 2 + ["key"] + [None] * 4
    )
    word = _generate_word(rng, _NAME_SYLLABLES)
    other_word = _generate_word(rng, _NAME_SYLLABLES)
    if kind is None:
        apply_shape = rng.choice(
            [
                str.title,
                str.title,
                str.title,
                str.upper,
                lambda text: f"{text}{len(other_word)}",
            ]
        )
        heading = " ".join(
            _generate_word(rng) for _ in range(rng.choice((2, 3, 6, 40)))
        ).title()
        repeated_words = " ".join(
            [rng.choice([other_word, apply_shape(other_word)])]
            * rng.choice((2, 3, 10, 60))
        )
        negative_phrase = rng.choice(
            [heading, repeated_words, *rng.choices(NEGATIVE_PHRASES, k=2)]
        )
        return [[(negative_phrase, None)], *[[(apply_shape(word), None)]] * n_repeats]
    if kind == "key":
        prefix, alphabet, length = rng.choice(API_KEY_FORMATS)
        return [[(prefix + "".join(rng.choices(alphabet, k=length)), "secret")]]

    cue = rng.choice(CUES[kind])
    suffix = '"' if cue.endswith('"') else rng.choice(["", "", ",", "."])
    if kind == "name":
        mention = word.title()
        first_phrase = [
            (cue, None),
            (
                rng.choice(
                    [word, f"{other_word} {word}", f"{word} {other_word}"]
                ).title(),
                kind,
            ),
        ]
        if rng.random() < 0.25:
            first_phrase = [
                (word, kind),
                (".", None),
                (other_word, kind),
                (f"@{_generate_word(rng)}.example", None),
            ]
    else:
        alphabet = rng.choice(
            ["0123456789abcdef", string.ascii_letters + string.digits]
        )
        random_secret = "".join(rng.choices(alphabet, k=rng.randint(8, 44)))
        mention = (
            random_secret
            if kind == "secret" and rng.random() < 0.8
            else f"{word}{rng.randint(1, 999)}"
        )
        first_phrase = [(cue, None), (mention, kind)]
    if kind != "secret" and first_phrase[0] == (cue, None) and rng.random() < 0.5:
        first_phrase = [(_randomize_cue(cue, rng), None), (first_phrase[1][0], None)]
        kind = None
    return [[*first_phrase, (suffix, None)], *[[(mention, kind)]] * n_repeats]


def _randomize_cue(cue: str, rng: random.Random) -> str:
    """Randomize a cue's letters but keep its shape, so the tagger learns the cue words rather than their shape."""
    letters = [
        rng.choice(string.ascii_lowercase) if character.isalpha() else character
        for character in cue
    ]
    return "".join(letters).capitalize() if cue[0].isupper() else "".join(letters)


def _render_example(phrases: list[list[tuple[str, str | None]]]) -> Example:
    text, spans = "", []
    for phrase in phrases:
        for segment, kind in phrase:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(segment)))
            text += segment
        text += " "
    return text, spans


def _generate_passage(rng: random.Random) -> list[str]:
    sentences = [
        " ".join(_generate_word(rng) for _ in range(rng.randint(2, 12)))
        for _ in range(5)
    ]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences).split()


def _generate_word(
    rng: random.Random, syllable_counts: Sequence[int] = range(2, 8)
) -> str:
    return "".join(
        rng.choice("bdfghjklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.choice(syllable_counts))
    )
