"""Fixed value lists of the ledger's input forms."""

# Built-in expense categories, in the order the forms list them.
BUILTIN_CATEGORIES = ["Food", "Transportation", "Entertainment", "Bills", "Housing", "Healthcare",
                      "Education", "Shopping", "Travel", "Investments", "Other"]

# Recurring template frequencies accepted by the form.
FREQUENCIES = ["Daily", "Weekly", "Bi-weekly", "Monthly", "Quarterly", "Yearly"]

# Exchange rates (units per 1 US dollar) used when no rate snapshot is usable.
DEFAULT_RATES = {"USD": 1.0, "EUR": 0.85, "GBP": 0.75, "JPY": 110.0}

# Default English stop words dropped from tag word counts (common function words).
STOP_WORDS = frozenset("""
a about above after again against all also am an and any are aren't as at
be because been before being below between both but by
can can't cannot com could couldn't
did didn't do does doesn't doing don't down during
each else ever
few for from further
get
had hadn't has hasn't have haven't having he he'd he'll he's hence her here here's hers herself
him himself his how how's however http
i i'd i'll i'm i've if in into is isn't it it's its itself
just
k
let's like
me more most mustn't my myself
no nor not
of off on once only or other otherwise ought our ours ourselves out over own
r
same shall shan't she she'd she'll she's should shouldn't since so some such
than that that's the their theirs them themselves then there there's therefore these they
they'd they'll they're they've this those through to too
under until up
very
was wasn't we we'd we'll we're we've were weren't what what's when when's where where's which
while who who's whom why why's with won't would wouldn't www
you you'd you'll you're you've your yours yourself yourselves
""".split())
