"""The English Snowball stemmer (Porter2), as a plain Python function.

Written from the published description of the algorithm (Porter, "The English
(Porter2) stemming algorithm", snowball.tartarus.org). It works on one lower-case
word; Spark code calls it through the vectorised helpers in ``quire.functions.udfs``,
which stem each distinct word of a batch once.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDINGS = frozenset("cdeghkmnrt")

# Whole words with a fixed stem, checked before any rule (the algorithm's exceptional forms).
_EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}

# Words left as they are once step 1a has run (the algorithm's second exception list).
_AFTER_STEP_1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]
)

# Prefixes whose end marks the start of region R1.
_R1_PREFIXES = ("gener", "commun", "arsen")

# Step 2 suffixes (removed or replaced in R1); "ogi" and "li" carry extra conditions.
_STEP2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}

# Step 3 suffixes (in R1); "ative" is removed only in R2.
_STEP3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}

# Step 4 suffixes deleted in R2; "ion" also needs a preceding s or t.
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ism", "ate", "iti", "ous", "ive", "ize", "ion",
)


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _regions(word: str) -> tuple[int, int]:
    """Start positions of R1 and R2 (len(word) when a region is empty)."""
    n = len(word)

    def after_vowel_consonant(start: int) -> int:
        i = start
        while i < n and word[i] not in _VOWELS:
            i += 1
        while i < n and word[i] in _VOWELS:
            i += 1
        return min(i + 1, n) if i < n else n

    r1 = None
    for prefix in _R1_PREFIXES:
        if word.startswith(prefix):
            r1 = len(prefix)
            break
    if r1 is None:
        r1 = after_vowel_consonant(0)
    r2 = after_vowel_consonant(r1)
    return r1, r2


def _ends_short_syllable(word: str) -> bool:
    n = len(word)
    if n >= 3:
        return (
            word[-3] not in _VOWELS
            and word[-2] in _VOWELS
            and word[-1] not in _VOWELS
            and word[-1] not in "wxY"
        )
    return n == 2 and word[0] in _VOWELS and word[1] not in _VOWELS


def _has_vowel(part: str) -> bool:
    return any(c in _VOWELS for c in part)


def stem(word: str) -> str:
    """Return the Porter2 stem of a lower-case English word."""
    if word is None:
        return None
    if word in _EXCEPTIONS:
        return _EXCEPTIONS[word]
    if len(word) <= 2:
        return word

    # Prelude: drop a leading apostrophe, mark consonant y as Y.
    if word.startswith("'"):
        word = word[1:]
        if len(word) <= 2:
            return word
    chars = list(word)
    if chars[0] == "y":
        chars[0] = "Y"
    for i in range(1, len(chars)):
        if chars[i] == "y" and chars[i - 1] in _VOWELS:
            chars[i] = "Y"
    word = "".join(chars)
    r1, r2 = _regions(word)

    # Step 0: possessive endings.
    suffix = _longest(word, ("'s'", "'s", "'"))
    if suffix:
        word = word[: -len(suffix)]

    # Step 1a: plurals.
    suffix = _longest(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        word = word[:-2]
    elif suffix in ("ied", "ies"):
        word = word[:-3] + ("i" if len(word) > 4 else "ie")
    elif suffix == "s":
        if _has_vowel(word[:-2]):
            word = word[:-1]

    if word in _AFTER_STEP_1A:
        return word

    # Step 1b: -eed, -ed, -ing and their -ly forms.
    suffix = _longest(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suffix in ("eed", "eedly"):
        if len(word) - len(suffix) >= r1:
            word = word[: -len(suffix)] + "ee"
    elif suffix:
        stemmed = word[: -len(suffix)]
        if _has_vowel(stemmed):
            word = stemmed
            if word.endswith(("at", "bl", "iz")):
                word += "e"
            elif word.endswith(_DOUBLES):
                word = word[:-1]
            elif r1 >= len(word) and _ends_short_syllable(word):
                word += "e"

    # Step 1c: final y after a consonant that is not the first letter.
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in _VOWELS:
        word = word[:-1] + "i"

    # Step 2.
    suffix = _longest(word, _STEP2)
    if suffix and len(word) - len(suffix) >= r1:
        if suffix == "ogi":
            if len(word) > 3 and word[-4] == "l":
                word = word[:-3] + "og"
        elif suffix == "li":
            if len(word) > 2 and word[-3] in _LI_ENDINGS:
                word = word[:-2]
        else:
            word = word[: -len(suffix)] + _STEP2[suffix]

    # Step 3.
    suffix = _longest(word, _STEP3)
    if suffix and len(word) - len(suffix) >= r1:
        if suffix == "ative":
            if len(word) - len(suffix) >= r2:
                word = word[:-5]
        else:
            word = word[: -len(suffix)] + _STEP3[suffix]

    # Step 4.
    suffix = _longest(word, _STEP4)
    if suffix and len(word) - len(suffix) >= r2:
        if suffix == "ion":
            if len(word) > 3 and word[-4] in "st":
                word = word[:-3]
        else:
            word = word[: -len(suffix)]

    # Step 5.
    if word.endswith("e"):
        at = len(word) - 1
        if at >= r2 or (at >= r1 and not _ends_short_syllable(word[:-1])):
            word = word[:-1]
    elif word.endswith("l"):
        if len(word) - 1 >= r2 and len(word) > 1 and word[-2] == "l":
            word = word[:-1]

    return word.replace("Y", "y")
