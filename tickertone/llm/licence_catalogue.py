"""Catalogue of licence families, with the classifier's features, templates and training examples."""

import re
import tomllib
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

from tickertone.llm import licence_wordings as wordings

PhrasesByFamily = Mapping[str, Sequence[str]]

NONE, UNKNOWN = "none", "unknown"

# N-grams made up entirely of stop words and numbers are excluded from the features.
_STOP_WORDS = (
    "a and are be by in is it los may not of or that the this to with you".split()
)

# Every Nth example is held out of training for calibration.
_HOLD_OUT_EVERY = 4

# Limit the model size: the features and their per-class weights are sent to every task.
_MAX_WEIGHTS = 2**20


class Catalogue:
    """Built-in licence families, plus user-supplied licence ``names`` and ``sentences`` by family.

    Phrases supplied for a built-in family extend its defaults. ``classes`` lists the paragraph
    labels, ``templates`` holds each phrase's family and n-grams, and ``features`` lists all n-grams.
    """

    def __init__(
        self,
        names: PhrasesByFamily | None = None,
        sentences: PhrasesByFamily | None = None,
    ):
        self._names = _merge_phrases(wordings.NAMES, names or {})
        self._sentences = _merge_phrases(wordings.SENTENCES, sentences or {})
        self.classes = [NONE, UNKNOWN, *sorted(self._names | self._sentences)]
        # Use unigrams only for licence names. Unigrams from sentences are common in any long text.
        self.templates = [
            (family, _extract_ngrams(phrase, sizes))
            for phrases_by_family, sizes in (
                (self._names, range(1, 4)),
                (self._sentences, range(2, 4)),
            )
            for family, phrases in phrases_by_family.items()
            for phrase in phrases
        ]
        if invalid_families := sorted(
            {family for family, ngrams in self.templates if not ngrams}
        ):
            raise ValueError(
                f"a wording of {', '.join(invalid_families)} has too few words to be recognised"
            )
        template_parts = (
            part
            for template in wordings.NOTICE_TEMPLATES
            for part in template.split("{}")
        )
        self.features = sorted(
            {"licensed"}.union(
                *(ngrams for _, ngrams in self.templates),
                *(_extract_ngrams(part, range(2, 4)) for part in template_parts),
            )
        )
        if len(self.features) * len(self.classes) > _MAX_WEIGHTS:
            raise ValueError(
                f"these wordings need a model of over {_MAX_WEIGHTS} weights"
            )

    @classmethod
    def read(cls, path: str) -> "Catalogue":
        """Load user-supplied phrases from the ``names`` and ``sentences`` tables of a TOML file."""
        tables = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if not tables.keys() <= {"names", "sentences"}:
            raise ValueError(f"{path} may hold only the tables names and sentences")
        return cls(**tables)

    def telling_words(self) -> list[str]:
        """Return the content words used in the features. Every feature contains at least one."""
        return sorted(filter(_is_content_word, set(" ".join(self.features).split())))

    def examples(self) -> Iterator[tuple[str, int, bool]]:
        """Yield labelled examples as (paragraph, class index, holdout flag) tuples.

        Unknown licences are split by name, so all notices for a licence are held out together.
        """
        class_index = self.classes.index
        known = [
            (name, family) for family, names in self._names.items() for name in names
        ]
        notices = [
            (tmpl.format(name), family)
            for name, family in known
            for tmpl in wordings.NOTICE_TEMPLATES
        ]
        for i, (notice, family) in enumerate(notices):
            context = wordings.CONTEXT_TEMPLATES[
                i // _HOLD_OUT_EVERY % len(wordings.CONTEXT_TEMPLATES)
            ]
            yield context.format(notice), class_index(family), i % _HOLD_OUT_EVERY == 0
        for context in wordings.CONTEXT_TEMPLATES:
            for family, sentences in self._sentences.items():
                yield from (
                    (context.format(text), class_index(family), False)
                    for text in sentences
                )
        unknown_names = [
            other
            for other in wordings.OTHER_NAMES
            if not any(
                _contains_phrase(other, name) or _contains_phrase(name, other)
                for name, _ in known
            )
        ]
        for i, name in enumerate(unknown_names):
            for template in wordings.NOTICE_TEMPLATES:
                yield template.format(name), class_index(
                    UNKNOWN
                ), i % _HOLD_OUT_EVERY == 0
        yield from (
            (text, class_index(NONE), False) for text in wordings.NEGATIVE_EXAMPLES
        )
        # Add unigrams as negative examples, since a single word is never a notice.
        yield from (
            (word, class_index(NONE), False)
            for word in self.features
            if " " not in word
        )


def _merge_phrases(
    built_in: PhrasesByFamily, custom: PhrasesByFamily
) -> dict[str, list[str]]:
    for family, phrases in custom.items():
        if family in (NONE, UNKNOWN):
            raise ValueError(f"a family can't be called {family}")
        if isinstance(phrases, str) or not phrases:
            raise ValueError(f"{family} needs a list of wordings")
    families = {**built_in, **custom}
    return {
        family: [*built_in.get(family, ()), *custom.get(family, ())]
        for family in families
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _contains_phrase(text: str, phrase: str) -> bool:
    return f" {' '.join(_tokenize(phrase))} " in f" {' '.join(_tokenize(text))} "


def _is_content_word(word: str) -> bool:
    return word not in _STOP_WORDS and not word.isdigit()


def _extract_ngrams(text: str, sizes: range) -> set[str]:
    words = _tokenize(text)
    ngrams = (
        words[start : start + size]
        for size in sizes
        for start in range(len(words) - size + 1)
    )
    return {" ".join(ngram) for ngram in ngrams if any(map(_is_content_word, ngram))}
