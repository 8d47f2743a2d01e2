"""Built-in word lists that seed the toxicity model before training."""

# Common English insults. Terms from other languages and communities are learned from labels.
INSULTS = """
    asshole bastard bitch cretin degenerate dickhead dimwit dipshit disgusting douchebag dumb
    dumbass fucker halfwit idiot idiotic imbecile jackass jerk loser lowlife moron moronic
    motherfucker nitwit pathetic scum scumbag shithead slut stupid twat vermin wanker whore
    worthless
""".split()

# Benign words within a small edit distance of an insult.
FUZZY_MATCH_ALLOWLIST = """
    batch birch botch bustard butch digesting discussing disguising disputing idiom idiomatic
    lager laser loner loper loses lover lower looser maroon mormon moro prophetic walker wander
    whole whose whorl where wore wordless
""".split()

# Words that introduce reported speech or a cited word, in English, German, French and Spanish.
REPORTING_WORDS = """
    said says wrote writes called calling quoted quote shouted yelled word words term terms phrase
    insult slur
    sagte schrieb nannte wort begriff
    écrit traité mot terme
    dijo escribió llamó palabra término
""".split()

# Second-person words that address the reader, in the same languages.
SECOND_PERSON_WORDS = """
    you your yours yourself youre
    dich dir dein deine bist
    toi vous
    eres usted tú
""".split()

# Leetspeak characters mapped to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
