"""Plain-Python Java String.hashCode, the plain model the column expression is checked against."""


def java_hash(s: str) -> int:
    h = 0
    for unit in _utf16_units(s):
        h = (31 * h + unit) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def _utf16_units(s: str):
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        yield (data[i] << 8) | data[i + 1]


def java_partition(s, n):
    if s is None:
        return None
    h = java_hash(s)
    r = abs(h) % n
    return r  # abs(h % n) with a truncating remainder equals abs(h) % n
