"""Word sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence

Pair = tuple[int, int]


def align_words(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text, template) position pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, of which the longest increasing subsequence
    is kept. Matches are extended to equal words adjacent to an anchor. Each remaining gap is then aligned the same
    way, since more words are unique within the smaller range.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (start, template_start), (end, template_end) = gaps.pop()
        text_range, template_range = range(start + 1, end), range(
            template_start + 1, template_end
        )
        # The text boundaries are not anchors, so matches are not extended from them.
        while (
            start >= 0
            and text_range
            and template_range
            and text[text_range[0]] == template[template_range[0]]
        ):
            pairs.append((text_range[0], template_range[0]))
            text_range, template_range = text_range[1:], template_range[1:]
        while (
            end < len(text)
            and text_range
            and template_range
            and text[text_range[-1]] == template[template_range[-1]]
        ):
            pairs.append((text_range[-1], template_range[-1]))
            text_range, template_range = text_range[:-1], template_range[:-1]

        template_pos = _get_unique_word_positions(template, template_range)
        candidates = [
            (pos, template_pos[word])
            for word, pos in _get_unique_word_positions(text, text_range).items()
            if word in template_pos
        ]
        if anchors := longest_increasing_subsequence(candidates):
            pairs += anchors
            gaps += zip(
                [(text_range.start - 1, template_range.start - 1), *anchors],
                [*anchors, (text_range.stop, template_range.stop)],
            )
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs whose second elements increase, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _get_unique_word_positions(
    words: Sequence[str], positions: range
) -> dict[str, int]:
    """Map each word that occurs exactly once within ``positions`` to its position, preserving order."""
    word_positions: dict[str, int | None] = {}
    for pos in positions:
        word_positions[words[pos]] = None if words[pos] in word_positions else pos
    return {word: pos for word, pos in word_positions.items() if pos is not None}
