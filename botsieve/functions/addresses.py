"""IP address helpers. All other modules treat addresses as opaque strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.functions.integers import int_div

# Network prefixes for synthetic users and bots, and the number of hosts per third octet.
USER_NETWORK = "172.10"
BOT_NETWORK = "172.20"
HOSTS_PER_SUBNET = 255

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DOTTED_QUAD = rf"\A(?:{_OCTET}\.){{3}}{_OCTET}\z"


def make_ip_address(network: str, index: Column) -> Column:
    """Build the IP address of the user or bot with the given ``index`` in ``network``."""
    subnet = int_div(index, HOSTS_PER_SUBNET)
    host = index % HOSTS_PER_SUBNET
    return F.concat_ws(".", F.lit(network), subnet.cast("string"), host.cast("string"))


def is_ipv4(ip: Column) -> Column:
    """Check whether ``ip`` is a strict dotted quad, without padding or leading zeros."""
    return ip.rlike(_DOTTED_QUAD)


def extract_subnet(ipv4: Column) -> Column:
    """Return the first three octets (the /24 prefix) of an IPv4 address."""
    return F.substring_index(ipv4, ".", 3)
