"""Fallbacks for the limits of Spark's JSON parser. They are slow; use only on affected rows.

The parser rejects valid JSON with over 1,000 levels of nesting, numbers of over 1,000 digits or
keys of over 50,000 characters, and it rounds long numbers and those with an exponent to a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_REJECTED_LENGTH = 1_000
_MAX_KEY_LENGTH = 50_000

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = rf"\G[ \t\r\n]*+({_STRING}|{_NUMBER}|true|false|null|[{{}}\[\]:,])"
_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})'

# JSON grammar as a pushdown automaton: maps the top stack state plus the token type to the states
# that replace it. Each state names what is expected next: the (d)ocument; the (f)irst key, a (k)ey,
# the (c)olon, a (v)alue or the (n)ext member of an object; or the (h)ead, an (e)lement or the
# (r)est of an array. Numbers, true, false and null have token type 0.
_GRAMMAR = {
    **{"d{": "f", 'f"': "c", "f}": "", 'k"': "c", "c:": "v", "n,": "k", "n}": ""},
    **{'v"': "n", "v0": "n", "v{": "fn", "v[": "hn"},
    **{'h"': "r", "h0": "r", "h{": "fr", "h[": "hr", "h]": ""},
    **{'e"': "r", "e0": "r", "e{": "fr", "e[": "hr", "r,": "e", "r]": ""},
}


def normalize_to_parser_limits(column_name: str) -> Column:
    """Rewrite the column's leading JSON object to fit the parser's limits; null if it is invalid.

    Nested values are emptied, oversized keys are blanked, and non-BIGINT numbers become 0.5.
    """
    transitions = ", ".join(
        f"'{state_token}', '{next_states}'"
        for state_token, next_states in _GRAMMAR.items()
    )
    token_type = """if(contains('{}[]:,"', left(token, 1)), left(token, 1), '0')"""
    return F.expr(f"""
        aggregate(
            regexp_extract_all({column_name}, r'{_TOKEN}', 1),
            named_struct('stack', 'd', 'kept', ''),
            (state, token) -> if(state.stack = '', state, named_struct(
                'stack', map({transitions})[left(state.stack, 1) || {token_type}] || substr(state.stack, 2),
                'kept', state.kept || CASE
                    WHEN length(left(state.stack, 3)) > if(token IN ('}}', ']'), 2, 1) THEN ''
                    WHEN state.stack <> 'v' AND octet_length(token) > {_MAX_KEY_LENGTH} THEN '""'
                    WHEN NOT token RLIKE '^[-0-9]' THEN token
                    ELSE coalesce(string({_exact_integer_sql("token")}), '0.5')
                END
            )),
            state -> if(state.stack = '', state.kept, NULL)
        )
    """)


def extract_exact_integer(column_name: str, key: str) -> Column:
    """Extract the JSON number at ``key`` as a BIGINT; null unless its literal is exactly integral."""
    quoted_json = f"""try_parse_json(regexp_replace({column_name}, r'{_NEXT_NUMBER}', '$1"$2"'))"""
    literal = f"try_variant_get({quoted_json}, '$.{key}', 'string')"
    return F.expr(
        f"transform(array({literal}), token -> {_exact_integer_sql('token')})[0]"
    )


def _exact_integer_sql(literal: str) -> str:
    """Build SQL casting a number literal to BIGINT; null if a fraction remains after the exponent."""
    digit_count = f"length(trim(TRAILING '0' FROM replace(regexp_substr({literal}, '[0-9.]+'), '.')))"
    exponent = (
        f"coalesce(try_cast(regexp_extract({literal}, '[eE](.*)', 1) AS double), 0)"
    )
    decimal_position = f"length(regexp_extract({literal}, '[0-9]+', 0)) + {exponent}"
    value = f"try_cast(try_cast({literal} AS double) AS bigint)"
    return f"if({digit_count} <= greatest({decimal_position}, 0), {value}, NULL)"
