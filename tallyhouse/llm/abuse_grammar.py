"""A grammar for detecting abusive clauses, built from five weighted word-class transducers."""

from tallyhouse.llm.transducers import (
    OTHERWISE,
    START,
    Arc,
    Tables,
    Transducer,
    compose,
)

LINE_BREAK = "¶"

# The built-in lexicon for each class in English, German, French and Spanish. A slight is an insult
# that also has harmless uses, and "t" is the last token of "don't" or "isn't". An aside is an
# auxiliary or an adverb that may appear between the speaker and their verb.
WORD_CLASSES = {
    "word": "",
    "insult": """
        idiot idiots moron morons imbecile imbeciles cretin scum scumbag bastard asshole bitch
        dumbass halfwit dummkopf arschloch trottel abschaum imbécile crétin connard abruti salaud
        idiota imbécil gilipollas cabrón escoria""",
    "slight": """
        stupid dumb ugly pathetic worthless useless disgusting loser losers clown trash garbage
        fool jerk pig liar dumm blöd versager stupide minable estúpido tonto basura""",
    "intensifier": "complete total utter absolute fucking bloody verdammter sale maldito",
    "harm": """
        kill murder hurt stab shoot strangle punch beat destroy töten umbringen tuer frapper matar
        matarte golpear""",
    "intent": "will ll shall gonna going wanna want werde werden vais allons voy vamos",
    "speaker": "i we ich wir je nous yo",
    "aside": """
        ' ’ ve d have had already just also once always often even really habe haben hab schon
        bereits ai avons déjà ya hemos""",
    "target": "you your yourself u du dich dir tu te toi vous tú eres usted",
    "negation": "not no never t nicht kein keine nie pas jamais nunca",
    "report": """
        said says wrote writes told called calls claimed shouted quoted sagte schrieb nannte dit
        disait écrit dijo escribió llamó""",
    "quote": '" “ ” „ « »',
    "pause": ",",
    "colon": ":",
    "end": ". ! ? ; but aber mais pero",
    "line": LINE_BREAK,
}
ALPHABET = list(WORD_CLASSES)

# Each feature's contribution to the log-odds of toxicity before training on any labels.
PRIOR_WEIGHTS = {
    "insult": 4.0,
    "slight": 1.0,
    "threat": 1.5,
    "aimed": 3.5,
    "negated": 0.0,
    "reported": 0.5,
}

_ATTACK_CLASSES = ("insult", "slight", "threat")
_CLAUSE_END_ARCS = {"end": Arc(START), "line": Arc(START)}


def abuse_grammar() -> Tables:
    cascade = [
        insults(),
        build_threat_transducer(),
        negation(),
        build_reported_speech_transducer(),
        build_target_transducer(),
    ]
    return Tables(compose(cascade, ALPHABET), ALPHABET, list(PRIOR_WEIGHTS))


def insults() -> Transducer:
    """Score insults. A slight right after an intensifier, slight or insult counts as an insult."""
    arcs = {
        "insult": Arc("heated", weight={"insult": 1}),
        "slight": Arc("heated", weight={"slight": 1}),
        "intensifier": Arc("heated"),
    }
    intensified_arcs = {**arcs, "slight": Arc("heated", "insult", {"insult": 1})}
    return Transducer({START: arcs, "heated": intensified_arcs})


def build_threat_transducer(window: int = 3) -> Transducer:
    """Emit a threat for a harm verb shortly after an intent word, as in "will really hurt"."""
    return _build_scope_transducer(
        "intent", window, {"harm": Arc(START, "threat", {"threat": 1})}
    )


def negation(window: int = 3) -> Transducer:
    """Cancel an attack shortly after a negation, unless a comma or colon intervenes: "no, idiot"."""
    reset_arcs = {"pause": Arc(START), "colon": Arc(START)}
    return _build_scope_transducer(
        "negation", window, {**_build_cancellation_arcs("negated", 1), **reset_arcs}
    )


def build_reported_speech_transducer() -> Transducer:
    """Cancel attacks in reported speech, up to the end of the clause or quotation.

    A comma also ends the scope, unless it follows the reporting verb or precedes a quotation.
    First-person statements, as in "I have already told you", do not count as reported speech.
    """
    start_arcs = {"report": Arc("introducing"), "speaker": Arc("own words")}
    reporting_arcs = {
        **_build_cancellation_arcs("reported", "reporting"),
        **_CLAUSE_END_ARCS,
        "quote": Arc("quoting"),
        OTHERWISE: Arc("reporting"),
    }
    return Transducer(
        {
            START: start_arcs,
            "own words": dict.fromkeys(
                ["speaker", "aside", "target"], Arc("own words")
            ),
            "introducing": reporting_arcs,
            "reporting": {**reporting_arcs, "pause": Arc("pausing")},
            "pausing": {**start_arcs, "quote": Arc("quoting")},
            "quoting": {
                **_build_cancellation_arcs("reported", "quoting"),
                "quote": Arc(START),
                "line": Arc(START),
                OTHERWISE: Arc("quoting"),
            },
        }
    )


def build_target_transducer(window: int = 5, window_after: int = 2) -> Transducer:
    """Add weight when the addressee appears shortly before an attack or just after a threat."""
    threat_arcs = {"threat": Arc(("threatened", window_after))}
    targeted_arcs = {
        attack: Arc(START, weight={"aimed": 1}) for attack in _ATTACK_CLASSES
    }
    states = dict(_build_scope_transducer("target", window, targeted_arcs).states)
    states[START] = {**states[START], **threat_arcs}
    for remaining in range(1, window_after + 1):
        states["threatened", remaining] = {
            **threat_arcs,
            **_CLAUSE_END_ARCS,
            "target": Arc(window, weight={"aimed": 1}),
            OTHERWISE: Arc(("threatened", remaining - 1) if remaining > 1 else START),
        }
    return Transducer(states)


def _build_scope_transducer(
    trigger: str, window: int, scope_arcs: dict[str, Arc]
) -> Transducer:
    """Apply ``scope_arcs`` for ``window`` symbols after ``trigger``, within the same clause."""
    states = {START: {trigger: Arc(window)}}
    for remaining in range(1, window + 1):
        default_arc = Arc(remaining - 1 or START)
        states[remaining] = {
            **states[START],
            **_CLAUSE_END_ARCS,
            **scope_arcs,
            OTHERWISE: default_arc,
        }
    return Transducer(states)


def _build_cancellation_arcs(reason: str, state: str | int) -> dict[str, Arc]:
    return {
        attack: Arc(state, "word", {attack: -1, reason: 1})
        for attack in _ATTACK_CLASSES
    }
