"""The Porter2 stemmer against worked examples and its length law."""

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.functions.porter2 import stem

EXAMPLES = {
    "books": "book", "reading": "read", "authority": "author", "character": "charact",
    "reader": "reader", "stories": "stori", "mystery": "mysteri", "running": "run",
    "skies": "sky", "generously": "generous", "dragons": "dragon", "castles": "castl",
    "ancient": "ancient", "caresses": "caress", "flies": "fli", "dies": "die", "mules": "mule",
    "denied": "deni", "agreed": "agre", "owned": "own", "humbled": "humbl", "sized": "size",
    "meeting": "meet", "stating": "state", "itemization": "item", "sensational": "sensat",
    "traditional": "tradit", "reference": "refer", "colonizer": "colon", "plotted": "plot",
    "consignment": "consign", "consistently": "consist", "knackeries": "knackeri",
    "generation": "generat", "fluently": "fluentli", "hopping": "hop", "hoped": "hope",
    "cried": "cri", "ties": "tie", "gas": "gas", "gaps": "gap", "kiwis": "kiwi", "dying": "die",
    "succeeded": "succeed", "proceed": "proceed", "communication": "communic", "happy": "happi",
    "by": "by", "say": "say", "enchanted": "enchant", "controlled": "control", "hopefully": "hope",
    "youth": "youth", "news": "news", "early": "earli", "only": "onli",
}


def test_worked_examples():
    wrong = {w: stem(w) for w, expected in EXAMPLES.items() if stem(w) != expected}
    assert wrong == {}


def test_possessives_and_apostrophes():
    assert stem("dragon's") == "dragon"
    assert stem("dragons'") == "dragon"
    assert stem("'tis") == "tis"


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="abcdefghijklmnopqrstuvwxyz", min_size=1, max_size=18))
def test_stem_is_never_longer(word):
    assert len(stem(word)) <= len(word)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="abcdefghijklmnopqrstuvwxyz", min_size=1, max_size=18))
def test_stem_depends_only_on_the_word(word):
    assert stem(word) == stem(str(word))
