"""Made-up log lines for the tests: a golden set and one variant per odd case.

None of these records describe real users or traffic; they are invented to
cover minute boundaries, the 120-byte limit, repeats, null coordinates, an
empty minute and a value beyond 32 bits.
"""

GOLDEN = [
    '{"ip":"192.0.2.1","user_id":"alice","lat":35.5,"lng":139.5,"timestamp":"2024-01-01T00:00:00.000000Z","http_request":"GET /a HTTP/1.0","http_response":200,"num_bytes":119,"user_agent":"agent/1"}',
    '{"ip":"192.0.2.1","user_id":"alice","lat":35.5,"lng":139.5,"timestamp":"2024-01-01T00:00:59.999999Z","http_request":"GET /b HTTP/1.0","http_response":200,"num_bytes":120,"user_agent":"agent/1"}',
    '{"ip":"192.0.2.2","user_id":"bob","lat":null,"lng":null,"timestamp":"2024-01-01T00:01:00.000000Z","http_request":"GET /a HTTP/1.0","http_response":200,"num_bytes":121,"user_agent":"agent/2"}',
    '{"ip":"192.0.2.2","user_id":"bob","lat":1.5,"lng":2.5,"timestamp":"2024-01-01T00:01:30.500000Z","http_request":"GET /c HTTP/1.0","http_response":404,"num_bytes":0,"user_agent":"agent/2"}',
    '{"ip":"192.0.2.2","user_id":"bob","lat":1.5,"lng":2.5,"timestamp":"2024-01-01T00:01:30.500000Z","http_request":"GET /c HTTP/1.0","http_response":404,"num_bytes":0,"user_agent":"agent/2"}',
    '{"ip":"192.0.2.3","user_id":"carol","lat":-33.5,"lng":151.25,"timestamp":"2024-01-01T00:03:10.000000Z","http_request":"GET /d HTTP/1.0","http_response":200,"num_bytes":3000000000,"user_agent":"agent/3"}',
]

BASE = GOLDEN[0]


def variant(old: str, new: str, line: str = BASE) -> str:
    assert old in line
    return line.replace(old, new, 1)


# Each case: a line and whether the open, exact and lenient parses accept it.
CASES = {
    "main format": (BASE, True, True, True),
    "surrounding spaces": ("   " + BASE + "  ", True, True, True),
    "text after the closing brace": (BASE + " trailing words", True, True, True),
    "extra key": (variant('"ip":', '"extra":1,"ip":'), False, False, True),
    "absent lat key": (variant('"lat":35.5,', ""), True, False, True),
    "lat null": (variant('"lat":35.5', '"lat":null'), True, True, True),
    "no user_agent key": (variant(',"user_agent":"agent/1"', ""), True, False, False),
    "num_bytes null": (variant('"num_bytes":119', '"num_bytes":null'), True, False, False),
    "quoted num_bytes": (variant('"num_bytes":119', '"num_bytes":"200"'), False, False, True),
    "quoted status": (variant('"http_response":200', '"http_response":"200"'), False, False, True),
    "fractional num_bytes": (variant('"num_bytes":119', '"num_bytes":1.5'), False, False, False),
    "single quotes": (BASE.replace('"', "'"), False, False, True),
    "repeated key": (variant('"num_bytes":119', '"num_bytes":5,"num_bytes":119'), True, True, True),
    "truncated": (BASE[:60], False, False, False),
    "blank": ("", False, False, False),
    "white space": ("   \t", False, False, False),
    "null literal": ("null", False, False, False),
    "top-level array": ("[" + BASE + "]", False, False, False),
    "number for a text field": (variant('"ip":"192.0.2.1"', '"ip":5'), False, False, True),
    "integer too large": (variant('"num_bytes":119', '"num_bytes":99999999999999999999'), False, False, False),
    "user_id null": (variant('"user_id":"alice"', '"user_id":null'), True, False, False),
}
