"""Finding people's names, from what the corpus itself shows about them, in DataFrame operations only.

A title or an introduction marks a person, and so does a known given name before a surname. The first
word of each full name that is marked in the former way becomes a known given name in all documents,
with the gender that its titles show.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.text import translate
from tallylake.llm import entities
from tallylake.llm.entities import WORD_END, WORD_START

KNOWN_GIVEN_NAMES = [name for names in entities.GIVEN_NAMES.values() for name in names]

_TITLE = "|".join(entities.TITLES)
_PARTICLE = "|".join(entities.SURNAME_PARTICLES)
_CASED_WORD = rf"(?!(?:{_TITLE}){WORD_END})(?:\p{{Lu}}')?\p{{Lu}}(?:\p{{Ll}}++(?:[-']?\p{{Lu}}\p{{Ll}}++)?|\p{{Lu}}++){WORD_END}"
_CASELESS_WORD = r"[\p{IsArabic}\p{IsHebrew}&&\p{L}]{2,}+"
_HAN_NAME = r"\p{IsHan}{2,3}+"
NAME_WORD = f"(?:{_CASED_WORD}|{_CASELESS_WORD}|{_HAN_NAME})"

_SURNAME_PREFIX = rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{_PARTICLE}) )?"
_SURNAME = _SURNAME_PREFIX + _CASED_WORD
_AFTER_INTRO_PHRASE = rf"(?<=(?iu:{'|'.join(entities.NAME_INTRO_PHRASES)}) )"
_NOT_SENTENCE_OPENER = rf"(?!(?i:{'|'.join(entities.SENTENCE_OPENERS)}|\w{{5,}}ly),)"

# Two words that would be a person if the first were a given name.
PERSON_CANDIDATE_PATTERN = rf"{WORD_START}(?=\p{{Lu}}){_CASED_WORD}(?= {_SURNAME})"

# Where a document's learned names go in `PERSON`. As it stands, it matches nothing.
_LEARNED_NAMES_PLACEHOLDER = "(?!)"
_GIVEN_NAME = (
    rf"(?=\p{{Lu}})(?iu:{'|'.join(KNOWN_GIVEN_NAMES)}|{_LEARNED_NAMES_PLACEHOLDER})"
)
_NAME_FORMS = (
    rf"(?:{_TITLE})\.? (?:{_CASED_WORD} )?(?:{_GIVEN_NAME} ){{0,3}}{_SURNAME}",
    rf"(?:{_TITLE})\.? ?(?:{_HAN_NAME}|{_CASELESS_WORD}(?: {_CASELESS_WORD})?)",
    # The tests in front spare most words the lists.
    rf"(?=\p{{L}}++ (?:\p{{Ll}}{{2,5}}+ ){{0,2}}\p{{Lu}})(?:{_GIVEN_NAME} ){{1,4}}{_SURNAME}",
    rf"(?=\S++ \p{{Lu}}){_NOT_SENTENCE_OPENER}{_CASED_WORD}, {_GIVEN_NAME}{WORD_END}(?! {_SURNAME})",
    rf"(?<=[\p{{L}}:] ){_AFTER_INTRO_PHRASE}{_CASED_WORD}(?: {_SURNAME})?",
)
PERSON_PATTERN = rf"(?=\p{{Lu}})(?:{'|'.join(_NAME_FORMS)})"

_LOWERCASE_WORD = r"(?<!\S)\p{Ll}++(?=[,.;:!?]?(?!\S))"
_FULL_NAME = rf"{WORD_START}(?=\p{{Lu}})(?:(?:{_TITLE})\.? |{_AFTER_INTRO_PHRASE}){_CASED_WORD}(?= {_SURNAME})"


def learn_given_names(texts: DataFrame) -> DataFrame:
    """Each unlisted `name` that some `text` uses as a given name, with the `gender` of most of its titles, if any."""
    found = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(_FULL_NAME), 0)).alias("found")
    )
    vote = {
        title: 1 if gender == "female" else -1
        for title, gender in entities.TITLES.items()
        if gender
    }
    lean = F.sum(translate(F.regexp_extract("found", r"^(\w+)\.? ", 1), vote))
    names = found.groupBy(F.initcap(F.substring_index("found", " ", -1)).alias("name"))
    learned = names.agg(
        F.when(lean > 0, "female").when(lean < 0, "male").alias("gender")
    )
    return learned.filter(~F.col("name").isin(*KNOWN_GIVEN_NAMES))


def with_learned_names(
    docs: DataFrame, key: str, text: Column, learned: DataFrame
) -> DataFrame:
    """Add to rows with a unique `key` the `learned` names that stand before a possible surname in their text.

    Everyday words are left out: "Will Smith" is a person only where a title or an introduction says so.
    """
    firsts = F.array_distinct(
        F.transform(
            F.regexp_extract_all(text, F.lit(PERSON_CANDIDATE_PATTERN), 0), F.initcap
        )
    )
    telling = learned.filter(~F.col("name").isin(*entities.COMMON_WORD_NAMES))
    used = docs.select(key, F.explode(firsts).alias("name")).join(
        telling, "name", "left_semi"
    )
    return docs.join(
        used.groupBy(key).agg(F.collect_list("name").alias("learned")), key, "left"
    )


def build_name_pattern(text: Column, learned: Column) -> Column:
    """A pattern for the parts of the names of the people in a text, wherever these stand in it.

    A part that is also an everyday word, by the list or because the text has it in lower case, is
    left alone at the start of a sentence unless more of the name follows.
    """
    person = F.replace(
        F.lit(WORD_START + PERSON_PATTERN),
        F.lit(_LEARNED_NAMES_PLACEHOLDER),
        _regex_alternation(learned),
    )
    people = F.array_join(F.regexp_extract_all(text, person, 0), " ")
    parts = F.array_distinct(
        F.regexp_extract_all(people, F.lit(f"{_HAN_NAME}|{WORD_START}{NAME_WORD}"), 0)
    )

    def pattern(parts: Column) -> Column:
        lower_case = F.transform(
            F.regexp_extract_all(text, F.lit(_LOWERCASE_WORD), 0), F.initcap
        )
        everyday = F.array_intersect(
            parts, F.array_union(lower_case, F.lit(list(entities.COMMON_WORD_NAMES)))
        )
        within = rf"(?:(?<=[\p{{L}}\p{{N}},;] )|(?<=(?:{_TITLE}|\p{{Lu}})\. ?)|{_AFTER_INTRO_PHRASE})"
        template = rf"%s|{WORD_START}(?:%s|{within}%3$s|%3$s(?=,? {_SURNAME_PREFIX}%4$s{WORD_END})){WORD_END}"
        unspaced = F.filter(parts, lambda part: part.rlike(_HAN_NAME))
        lists = map(
            _regex_alternation,
            (unspaced, F.array_except(parts, everyday), everyday, parts),
        )
        return F.when(F.size(parts) > 0, F.format_string(template, *lists))

    # Behind a lambda, the people are searched for once.
    return F.transform(F.array(parts), pattern)[0]


def _regex_alternation(words: Column) -> Column:
    """Alternatives, each before those that it starts with."""
    listed = F.concat(
        F.lit("(?:"), F.array_join(F.sort_array(words, asc=False), "|"), F.lit(")")
    )
    return F.when(F.array_size(words) > 0, listed).otherwise(_LEARNED_NAMES_PLACEHOLDER)
