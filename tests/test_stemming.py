import pytest
from pyspark.sql import functions as F

from shelfrank.functions.stemming import porter_stem
from shelfrank.functions.text import ENGLISH, english_stem

# Words and stems worked out by hand from the rules, each step's suffixes at least once.
STEMS = """
caresses caress | ponies poni | ties ti | caress caress | cats cat | feed feed | agreed agre | plastered plaster | bled bled
motoring motor | sing sing | conflated conflat | troubled troubl | sized size | hopping hop | tanned tan | falling fall
hissing hiss | fizzed fizz | failing fail | filing file | happy happi | sky sky | relational relat | conditional condit
rational ration | digitizer digit | radically radic | differently differ | vilely vile | analogously analog
predication predic | operator oper | feudalism feudal | decisiveness decis | hopefulness hope | callousness callous
formality formal | sensitivity sensit | sensibility sensibl | triplicate triplic | formative form | formalize formal
electricity electr | electrical electr | goodness good | revival reviv | allowance allow | inference infer | airliner airlin
gyroscopic gyroscop | adjustable adjust | defensible defens | irritant irrit | replacement replac | adjustment adjust
dependent depend | adoption adopt | communism commun | activate activ | homologous homolog | effective effect
probate probat | rate rate | cease ceas | controlling control | rolls roll | yes ye | toy toi | enjoyed enjoi | crying cry
""".replace("\n", " | ")


@pytest.mark.parametrize("pair", [p.strip() for p in STEMS.split("|") if p.strip()])
def test_stem(pair):
    word, stem = pair.split()
    assert porter_stem(word) == stem


def test_only_plain_words_are_stemmed():
    assert [english_stem(t) for t in ("is", "ps5s", "cafés", "boxes")] == ["is", "ps5s", "cafés", "box"]


def test_english_tokens(spark):
    text = "The Dog’s toys and the cat's TOYS, it's 's' for dogs' 5's"
    row = spark.range(1).select(ENGLISH.tokens(F.lit(text)).alias("t")).first()
    assert row.t == ["dog", "toys", "cat", "toys", "s", "dogs", "5"]
