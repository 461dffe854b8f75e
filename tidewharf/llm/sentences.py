"""Tokenize a chunk of texts into sentences and lowercase terms."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidewharf.llm.slabs import WHITE_SPACE, Bytes, CharacterClasses, changes

STEM_LENGTHS = (5, 7)

_WORD, _BLANK, _STOP, _BREAK = range(1, 5)
# A stop character ends a sentence only if followed by whitespace; a break character always does.
_STOPS, _BREAKS = ".!?…", "\n。！？"


@dataclass(frozen=True)
class Sentences:
    """Sentences with at least one term. `starts` and `ends` are byte offsets into the chunk."""

    terms: pa.Array
    sentence_of_term: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class SentenceSplitter:
    """Split texts into sentences and terms: words (alphanumeric runs) and stems of long words.

    Prefix stems such as `disgu-` and `disgust-` let a model generalize across forms of a word; the
    longer stem distinguishes it from harmless words with the same short prefix. A sentence starts
    at its first word.
    """

    def __init__(self):
        chars_by_class = {_BLANK: WHITE_SPACE, _STOP: _STOPS, _BREAK: _BREAKS}
        self._classes = CharacterClasses(_WORD, _WORD, chars_by_class)

    def split(self, texts: Bytes) -> Sentences:
        classes = self._classes.of_bytes(texts.data)
        word_bytes, word_starts = texts.stretches(classes == _WORD)
        curr, next_ = classes[:-1], classes[1:]
        ends_sentence = (curr == _STOP) & (next_ == _BLANK) | (curr == _BREAK) & (
            next_ != _BREAK
        )
        boundaries = np.union1d(np.flatnonzero(ends_sentence) + 1, texts.offsets)
        boundary_indices = np.searchsorted(boundaries, word_starts, "right")
        is_first = changes(boundary_indices)
        starts = word_starts[is_first]
        words = pc.utf8_lower(word_bytes.to_arrow(pa.string()))
        sentence_ids = np.cumsum(is_first) - 1
        terms = [words]
        term_sentence_ids = [sentence_ids]
        lengths = pc.utf8_length(words).to_numpy()
        for stem_length in STEM_LENGTHS:
            is_long = lengths > stem_length
            stems = pc.utf8_slice_codeunits(words.filter(is_long), 0, stem_length)
            terms.append(pc.binary_join_element_wise(stems, "-", ""))
            term_sentence_ids.append(sentence_ids[is_long])
        return Sentences(
            terms=pa.concat_arrays(terms),
            sentence_of_term=np.concatenate(term_sentence_ids),
            row=np.searchsorted(texts.offsets, starts, "right") - 1,
            starts=starts,
            ends=boundaries[boundary_indices[is_first]],
        )
