"""Lexicons for the abuse grammar in English, German, French and Spanish, one language per line."""

# Seed insult lexicon, available without labeled data. Training extends it and reweights each term.
INSULTS = """
    asshole bastard bitch cretin dickhead dumbass idiot idiots imbecile jackass loser losers moron morons pathetic
    scum scumbag stupid worthless
    abschaum arschloch dummkopf mistkerl schwachkopf trottel versager vollidiot
    abruti connard connasse crétin imbécile salaud salope
    cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo
""".split()

# Words that intensify the following insult.
INTENSIFIERS = """
    absolute bloody complete damn filthy fucking total utter
    dreckiger elender verdammter
    espèce putain sale
    maldita maldito puto
""".split()

# Verbs of violence against a person.
VIOLENT_VERBS = """
    hang hurt kill murder punch rape shoot stab strangle torture
    abstechen erschießen töten umbringen
    étrangler frapper poignarder tuer
    apuñalar estrangular golpear matar
""".split()

# Words that signal intent or incitement.
INTENT_MARKERS = """
    go going gonna i'll shall should we'll will
    werde werden
    allons vais
    vamos voy
""".split()

# Second-person words that address a target.
TARGET_WORDS = """
    you you're your yourself yourselves
    dich dir du euch
    te toi tu vous
    eres tú usted ustedes
""".split()

# Words that negate what follows.
NEGATIONS = """
    ain't aren't can't cannot didn't doesn't don't isn't never no nobody nor not wasn't weren't won't wouldn't
    kein keine nicht nie niemals
    jamais ne pas
    jamás nadie nunca
""".split()

# Words that introduce reported speech.
REPORTING_VERBS = """
    according alleged called claimed quoted reported said says shouted told tweeted wrote yelled
    nannte sagte schrieb
    déclaré dit écrit traité
    dijo escribió llamó
""".split()

# Words that start a new clause.
CONJUNCTIONS = """
    but however
    aber sondern
    mais
    pero sino
""".split()
