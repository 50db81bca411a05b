"""Pure-Python reference for sanitisation. Assumes each text has at most one e-mail address and no other PII."""

import math
import re
from collections import Counter, defaultdict

EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def get_term_and_stem(word):
    return word.lower(), word.lower()[:3] + "*"


def revealing(texts):
    """Count the distinct contexts for each pair of an address and a term or stem that identifies it."""
    words = [word for text in texts for word in re.findall(r"\w+", text)]
    occurrences = Counter(form for word in words for form in get_term_and_stem(word))
    context_sizes = Counter()
    contexts_by_pair = defaultdict(list)
    for mention in filter(None, map(EMAIL_PATTERN.search, texts)):
        start, end = mention.span()
        for word in re.finditer(r"\w+", mention.string):
            if start - 80 <= word.start() < start or end < word.end() <= end + 80:
                context_sizes[mention[0]] += 1
                for form in get_term_and_stem(word[0]):
                    contexts_by_pair[mention[0], form].append(
                        mention.string[max(0, start - 80) : end + 80]
                    )
    return {
        (address, form): len(set(contexts))
        for (address, form), contexts in contexts_by_pair.items()
        if 1
        - math.log(len(contexts) / occurrences[form])
        / math.log(context_sizes[address] / (len(words) + 1))
        >= 0.95
    }


def sanitised(texts):
    pairs = revealing(texts)

    def redact(text):
        risky_forms = {
            form
            for (address, form), n_contexts in pairs.items()
            if n_contexts >= 4 or address in text
        }

        def replace_match(match):
            term, stem = get_term_and_stem(match[0])
            if "@" in term:
                return "[EMAIL]"
            if term not in risky_forms:
                return match[0]
            return "" if stem in risky_forms or len(term) <= 3 else match[0][:3] + "*"

        return re.sub(rf"{EMAIL_PATTERN.pattern}|\w+", replace_match, text)

    return list(map(redact, texts))
