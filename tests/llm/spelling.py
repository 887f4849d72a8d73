"""Brute-force reference implementation of spelling variant detection."""


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    """Return sorted tuples of (word, canonical form, root, word count, neighbour count, canonical form count)."""
    replacements = ["", *{letter for word in counts for letter in word}]

    def find_neighbours(word: str) -> set[str]:
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        return (
            {
                prefix + char + suffix
                for prefix, suffix in splits
                for char in replacements
            }
            & counts.keys()
        ) - {word}

    neighbours = {word: find_neighbours(word) for word in counts}
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    canonical_forms = {
        word: other
        for word, other in top_neighbours.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return sorted(
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, count in counts.items()
    )
