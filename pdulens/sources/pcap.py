"""Capture files to packet rows, framed on the executors.

A capture file has no sync markers, so it is framed by one task from start to
end; files are the unit of parallelism (rotate captures at a size that fits a
task, ~128 MB).  The framing runs in `mapInPandas` over rows of
(path, content) as `spark.read.format("binaryFile")` yields them; Arrow batches
are capped by ``spark.sql.execution.arrow.maxBytesPerBatch``, so a batch holds
few whole files.

Supported: classic pcap in both byte orders with micro- or nanosecond times,
Ethernet link type with at most one 802.1Q tag, IPv4 and IPv6 carrying TCP,
UDP or other protocols.  The IP length bounds the payload, so frame padding is
never read as data.  A final record cut short is dropped; other formats
(pcapng, unknown) yield no packets and are reported by `capture_summary`.
"""

from __future__ import annotations

import ipaddress
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd

PCAP_MAGICS = {
    # first four bytes on disk -> (byte order, time unit)
    bytes.fromhex("d4c3b2a1"): ("little", "us"),
    bytes.fromhex("a1b2c3d4"): ("big", "us"),
    bytes.fromhex("4d3cb2a1"): ("little", "ns"),
    bytes.fromhex("a1b23c4d"): ("big", "ns"),
}
PCAPNG_MAGIC = bytes.fromhex("0a0d0d0a")
ETH_IPV4, ETH_IPV6, ETH_VLAN = 0x0800, 0x86DD, 0x8100
LINKTYPE_ETHERNET = 1

PACKET_SCHEMA = (
    "capture_file string, packet_number bigint, event_time timestamp, ip_version int, "
    "ip_protocol int, source_ip string, source_port int, dest_ip string, dest_port int, "
    "payload binary"
)
SUMMARY_SCHEMA = (
    "path string, format string, byte_order string, time_unit string, link_type bigint, "
    "record_count bigint, truncated boolean, first_time timestamp, last_time timestamp"
)


def file_format(content: bytes) -> str:
    head = bytes(content[:4])
    if head in PCAP_MAGICS:
        return "pcap"
    if head == PCAPNG_MAGIC:
        return "pcapng"
    return "unknown"


def _records(content: bytes):
    """Yields (index, micros, frame bytes) of complete records, then a final truncated flag."""
    order, unit = PCAP_MAGICS[bytes(content[:4])]
    e = "<" if order == "little" else ">"
    hdr = struct.Struct(e + "IIII")
    pos, n, i = 24, len(content), 0
    while pos + 16 <= n:
        sec, frac, incl, _orig = hdr.unpack_from(content, pos)
        end = pos + 16 + incl
        if end > n:
            break
        us = sec * 1_000_000 + (frac // 1000 if unit == "ns" else frac)
        i += 1
        yield i, us, content[pos + 16:end]
        pos = end
    yield None, pos != n, None


def _frame_ip(frame: bytes):
    """(ip_version, protocol, src, sport, dst, dport, payload) of an Ethernet frame, or None."""
    if len(frame) < 14:
        return None
    etype = int.from_bytes(frame[12:14], "big")
    off = 14
    if etype == ETH_VLAN:
        if len(frame) < 18:
            return None
        etype = int.from_bytes(frame[16:18], "big")
        off = 18
    if etype == ETH_IPV4:
        if len(frame) < off + 20:
            return None
        vihl = frame[off]
        ihl = (vihl & 0x0F) * 4
        total = int.from_bytes(frame[off + 2:off + 4], "big")
        proto = frame[off + 9]
        src = str(ipaddress.IPv4Address(frame[off + 12:off + 16]))
        dst = str(ipaddress.IPv4Address(frame[off + 16:off + 20]))
        ip_end = min(off + total, len(frame))
        body_start = off + ihl
        version = 4
    elif etype == ETH_IPV6:
        if len(frame) < off + 40:
            return None
        plen = int.from_bytes(frame[off + 4:off + 6], "big")
        proto = frame[off + 6]
        src = str(ipaddress.IPv6Address(frame[off + 8:off + 24]))
        dst = str(ipaddress.IPv6Address(frame[off + 24:off + 40]))
        body_start = off + 40
        ip_end = min(body_start + plen, len(frame))
        version = 6
    else:
        return None
    body = frame[body_start:ip_end]
    sport = dport = None
    if proto == 6 and len(body) >= 20:
        sport = int.from_bytes(body[0:2], "big")
        dport = int.from_bytes(body[2:4], "big")
        payload = body[(body[12] >> 4) * 4:]
    elif proto == 17 and len(body) >= 8:
        sport = int.from_bytes(body[0:2], "big")
        dport = int.from_bytes(body[2:4], "big")
        payload = body[8:]
    else:
        payload = body
    return version, proto, src, sport, dst, dport, bytes(payload)


def _record_index(content: bytes):
    """Arrays (record number, microseconds, frame start, frame length) of complete records."""
    order, unit = PCAP_MAGICS[bytes(content[:4])]
    e = "<" if order == "little" else ">"
    hdr = struct.Struct(e + "IIII")
    pos, n = 24, len(content)
    us, starts, lens = [], [], []
    unpack = hdr.unpack_from
    while pos + 16 <= n:
        sec, frac, incl, _orig = unpack(content, pos)
        end = pos + 16 + incl
        if end > n:
            break
        us.append(sec * 1_000_000 + (frac // 1000 if unit == "ns" else frac))
        starts.append(pos + 16)
        lens.append(incl)
        pos = end
    return (np.arange(1, len(us) + 1, dtype=np.int64), np.array(us, dtype=np.int64),
            np.array(starts, dtype=np.int64), np.array(lens, dtype=np.int64))


def _u8(buf: np.ndarray, idx: np.ndarray) -> np.ndarray:
    return buf[idx].astype(np.int64)


def _u16(buf: np.ndarray, idx: np.ndarray) -> np.ndarray:
    return (buf[idx].astype(np.int64) << 8) | buf[idx + 1].astype(np.int64)


def _ipv4_text(buf: np.ndarray, at: np.ndarray) -> list[str]:
    octets = np.stack([buf[at + i] for i in range(4)], axis=1)
    return [f"{a}.{b}.{c}.{d}" for a, b, c, d in octets.tolist()]


def frame_columns(path: str, content: bytes) -> dict | None:
    """Packet columns of one capture file (None for non-pcap files or no IP packets).

    Record headers are walked in order (records have no sync marker); the
    Ethernet, VLAN, IP and TCP/UDP fields of all frames are then read with
    array operations, and each payload is cut by its IP length.
    """
    if file_format(content) != "pcap" or len(content) < 24:
        return None
    link = struct.unpack_from("<I" if PCAP_MAGICS[bytes(content[:4])][0] == "little" else ">I", content, 20)[0]
    if link != LINKTYPE_ETHERNET:
        return None
    num, us, fs, fl = _record_index(content)
    if len(num) == 0:
        return None
    buf = np.frombuffer(content, dtype=np.uint8)
    # Guard every read with the frame length; a short frame is not an IP packet.
    ok = fl >= 14
    etype = np.where(ok, _u16(buf, np.where(ok, fs + 12, 0)), -1)
    vlan = ok & (etype == ETH_VLAN) & (fl >= 18)
    etype = np.where(vlan, _u16(buf, np.where(vlan, fs + 16, 0)), np.where(etype == ETH_VLAN, -1, etype))
    off = np.where(vlan, 18, 14)
    v4 = (etype == ETH_IPV4) & (fl >= off + 20)
    v6 = (etype == ETH_IPV6) & (fl >= off + 40)
    ip = fs + off
    ip_end_frame = fs + fl
    safe4 = np.where(v4, ip, 0)
    safe6 = np.where(v6, ip, 0)
    ihl = (_u8(buf, safe4) & 0x0F) * 4
    total4 = _u16(buf, safe4 + 2)
    proto = np.where(v4, _u8(buf, safe4 + 9), np.where(v6, _u8(buf, safe6 + 6), -1))
    plen6 = _u16(buf, safe6 + 4)
    body = np.where(v4, ip + ihl, ip + 40)
    ip_end = np.where(v4, np.minimum(ip + total4, ip_end_frame), np.minimum(ip + 40 + plen6, ip_end_frame))
    blen = ip_end - body
    tcp = (v4 | v6) & (proto == 6) & (blen >= 20)
    udp = (v4 | v6) & (proto == 17) & (blen >= 8)
    ports_at = np.where(tcp | udp, body, 0)
    sport = _u16(buf, ports_at)
    dport = _u16(buf, ports_at + 2)
    doff = (_u8(buf, np.where(tcp, body + 12, 0)) >> 4) * 4
    pay = np.where(tcp, body + doff, np.where(udp, body + 8, body))
    pay = np.minimum(pay, np.maximum(ip_end, body))

    keep = np.flatnonzero(v4 | v6)
    if len(keep) == 0:
        return None
    k4 = v4[keep]
    src = np.array(_ipv4_text(buf, safe4[keep] + 12), dtype=object)
    dst = np.array(_ipv4_text(buf, safe4[keep] + 16), dtype=object)
    for j in np.flatnonzero(~k4).tolist():
        a = int(ip[keep[j]])
        src[j] = str(ipaddress.IPv6Address(content[a + 8:a + 24]))
        dst[j] = str(ipaddress.IPv6Address(content[a + 24:a + 40]))
    has_ports = (tcp | udp)[keep]
    starts, stops = pay[keep].tolist(), ip_end[keep].tolist()
    return {
        "capture_file": [path] * len(keep),
        "packet_number": num[keep],
        "_us": us[keep],
        "ip_version": np.where(k4, 4, 6).astype(np.int32),
        "ip_protocol": proto[keep].astype(np.int32),
        "source_ip": src,
        "source_port": pd.arrays.IntegerArray(np.where(has_ports, sport[keep], 0).astype(np.int32), ~has_ports),
        "dest_ip": dst,
        "dest_port": pd.arrays.IntegerArray(np.where(has_ports, dport[keep], 0).astype(np.int32), ~has_ports),
        "payload": [content[a:b] if b > a else b"" for a, b in zip(starts, stops)],
    }


def frame_file(path: str, content: bytes) -> list[tuple]:
    """Packet rows of one capture file (empty for non-pcap files), as plain tuples."""
    cols = frame_columns(path, content)
    if cols is None:
        return []
    out = []
    for i in range(len(cols["capture_file"])):
        sp, dp = cols["source_port"][i], cols["dest_port"][i]
        out.append((path, int(cols["packet_number"][i]), int(cols["_us"][i]), int(cols["ip_version"][i]),
                    int(cols["ip_protocol"][i]), cols["source_ip"][i], None if sp is pd.NA else int(sp),
                    cols["dest_ip"][i], None if dp is pd.NA else int(dp), cols["payload"][i]))
    return out


def frame_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: (path, content) rows to packet rows."""
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            cols = frame_columns(path, bytes(content) if content is not None else b"")
            if cols is None:
                continue
            out = pd.DataFrame(cols)
            out["event_time"] = pd.to_datetime(out["_us"], unit="us", utc=True)
            yield out[["capture_file", "packet_number", "event_time", "ip_version", "ip_protocol",
                       "source_ip", "source_port", "dest_ip", "dest_port", "payload"]]


def summarize_file(path: str, content: bytes) -> tuple:
    fmt = file_format(content)
    if fmt != "pcap":
        return (path, fmt, None, None, None, None, None, None, None)
    order, unit = PCAP_MAGICS[bytes(content[:4])]
    if len(content) < 24:
        return (path, fmt, order, unit, None, 0, True, None, None)
    link = struct.unpack_from("<I" if order == "little" else ">I", content, 20)[0]
    count, first, last, truncated = 0, None, None, False
    for idx, us, _frame in _records(content):
        if idx is None:
            truncated = us
            break
        count += 1
        first = us if first is None or us < first else first
        last = us if last is None or us > last else last
    return (path, fmt, order, unit, link, count, truncated, first, last)


def summary_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: one summary row per capture file."""
    cols = ["path", "format", "byte_order", "time_unit", "link_type", "record_count", "truncated",
            "first_time", "last_time"]
    for pdf in batches:
        rows = [summarize_file(p, bytes(c) if c is not None else b"") for p, c in zip(pdf["path"], pdf["content"])]
        out = pd.DataFrame(rows, columns=cols)
        for c in ("first_time", "last_time"):
            out[c] = pd.to_datetime(out[c].astype("Int64"), unit="us", utc=True)
        out["link_type"] = out["link_type"].astype("Int64")
        out["record_count"] = out["record_count"].astype("Int64")
        out["truncated"] = out["truncated"].astype("boolean")
        yield out
