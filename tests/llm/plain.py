"""Plain, slow versions of the text operators, which tests compare the Spark jobs with."""

import hashlib
import re


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans):
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))


def secret_spans(text):
    """(start, rank, end, kind) of labelled secrets, access identifiers and hexadecimal runs."""
    label = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    value = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [(m.start(), 0, m.end(), "assign") for m in re.finditer(label + value, text or "") if len(m[2]) >= 12]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    return out + [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 16]


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def personal_spans(text):
    """(start, rank, end, kind) of addresses, cards and phone numbers."""
    text, digits = text or "", lambda m: re.sub("[^0-9]", "", m[0])
    out = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end(), "ip"))
    out += [(m.start(), 2, m.end(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return out + [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contamination(docs, items, window=10):
    """Per text: number of words, words hit, and the ids of the items that hit it."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    known = {}
    for item_id, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            known.setdefault(tuple(w[i : i + size]), set()).add(item_id)
    sizes = {len(k) for k in known}
    out = []
    for text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in known:
                    hit.update(range(i, i + size))
                    found |= known[tuple(w[i : i + size])]
        out.append((len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


def fingerprint(text, size=4):
    import xxhash

    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered(text)) if w]
    grams = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, prints, distance=4):
    """The smallest id that each row reaches over fingerprints at most ``distance`` bits apart."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    first = {}
    for i, p in enumerate(prints):
        root[find(i)] = find(first.setdefault(p, i))
    distinct = list(first.items())
    for k, (p, i) in enumerate(distinct):
        for q, j in distinct[:k]:
            if (p ^ q).bit_count() <= distance:
                root[find(i)] = find(j)
    least = {}
    for i, doc_id in enumerate(ids):
        if doc_id is not None:
            least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return [least.get(find(i)) for i in range(len(ids))]
