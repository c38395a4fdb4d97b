"""Label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsight.schema import TUNNEL_CLASSES


def tunnel_label(label1: Column | str = "label1") -> Column:
    """1 when the tunnel label is exactly 'VPN' or 'Tor'; 0 otherwise, null included.

    Case and spaces matter: 'vpn', 'TOR' and ' VPN' are not tunnel classes.
    """
    c = F.col(label1) if isinstance(label1, str) else label1
    return F.when(c.isin(*TUNNEL_CLASSES), F.lit(1)).otherwise(F.lit(0))
