"""Plain-Python restatements of the text rules, used as independent oracles."""

import hashlib

LEXICON = {
    "adverse", "breach", "competitive", "compliance", "cybersecurity", "debt", "decline",
    "delay", "disruption", "downturn", "economic", "failure", "fluctuation", "inflationary",
    "lawsuit", "liability", "litigation", "negative", "pandemic", "recession", "regulatory",
    "risk", "shortage", "uncertainty", "volatility",
}
UNCERTAIN = ("could", "may", "might", "potential", "uncertain", "adverse")


PHRASE = "table of contents"
DELETED = {*range(9), 11, 12, *range(14, 32), 127}


def clean(text):
    """Words joined by single spaces, then without the phrase and control characters."""
    line = " ".join((text or "").split())
    kept, i = [], 0
    while i < len(line):
        if line[i : i + len(PHRASE)].lower() == PHRASE:
            i += len(PHRASE)
        else:
            kept.append(line[i])
            i += 1
    return "".join(ch for ch in kept if ord(ch) not in DELETED)


def split(text):
    """Sentences end at a space after a full stop, exclamation or question mark."""
    line, found, current = clean(text).strip(), [], ""
    if len(line) > 50:
        for ch in line + " ":
            if ch == " " and current[-1:] in (".", "!", "?"):
                found.append(current.strip())
                current = ""
            else:
                current += ch
        found.append(current.strip())
    return [sentence for sentence in found if len(sentence) > 10]


def whole_words(text):
    """Runs of letters, digits and underscores."""
    return {w for w in "".join(ch if ch.isalnum() or ch == "_" else " " for ch in text).split()}


def sentence_row(sentence):
    folded = sentence.lower()
    return {
        "sentence": sentence,
        "word_count": sum(1 for token in sentence.split(" ") if token),
        "contains_risk": folded.find("risk") >= 0,
        "contains_uncertainty": max(folded.find(term) for term in UNCERTAIN) >= 0,
        "risk_keywords": sorted(word for word in LEXICON if word in whole_words(folded)),
    }


def current_texts(responses, item="1A"):
    """{(ticker, year): row} of the latest accepted response per filing."""
    best = {}
    for r in responses:
        if r["item"] != item or r["status_code"] != 200 or not (r["body"] or "").strip():
            continue
        k = (r["ticker"].strip().upper(), r["year"])
        rank = (r["fetched_at"], r["response_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def sha(s):
    return hashlib.sha256(s.encode("utf-8")).hexdigest()
