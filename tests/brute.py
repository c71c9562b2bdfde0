"""Row-by-row Python versions of the feed rules, used as an independent check of the Spark jobs.

They read the same line tables with pyarrow and the ``json`` module and share
no code with the library.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

WS = " \t\n\r\f\x0b"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def blank(line: str) -> bool:
    return line.strip(WS) == ""


def obj(line):
    """The decoded object, or None when the text is not one JSON object."""
    if line is None:
        return None
    try:
        v = json.loads(line.strip(WS))
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def text(v):
    """A JSON value as the jobs render it: strings as is, numbers in decimal, None stays None."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def getp(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def level(v):
    """An object, or text holding one; None for anything else."""
    if isinstance(v, dict):
        return v
    if isinstance(v, str):
        return obj(v)
    return None


# ---------------------------------------------------------------- TZ integers

EVE = ["apply_request_sum", "apply_reject_sum", "verif_sum", "register_sum", "repay_fail_sum", "repay_remind_sum", "overdue_sum", "loan_offer_sum", "overdue_repay_sum"]
PLAT = ["apply_request_count", "repay_fail_count", "apply_reject_count", "verif_count", "repay_remind_count", "loan_offer_count", "overdue_count", "overdue_replay_count", "register_count"]
SECT = ["apply_request_count", "repay_fail_count", "verif_count", "overdue_count", "register_count", "overdue_repay_count", "apply_reject_count", "repay_remind_count", "loan_offer_count"]


def is_int(v) -> bool:
    return v is None or (isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX)


def tz_ints_ok(data) -> bool:
    if data is None:
        return True
    if not isinstance(data, dict):
        return False
    if not (is_int(data.get("score_l")) and is_int(data.get("score_s"))):
        return False
    mbs = data.get("mb_infos")
    if mbs is None:
        return True
    if not isinstance(mbs, list):
        return False
    for mb in mbs:
        if mb is None:
            continue
        if not isinstance(mb, dict):
            return False
        ci = mb.get("credit_info")
        if ci is None:
            continue
        if not isinstance(ci, dict):
            return False
        for lst, names in (("eveSums", EVE), ("platform_Infos", PLAT), ("sections", SECT)):
            items = ci.get(lst)
            if items is None:
                continue
            if not isinstance(items, list):
                return False
            for e in items:
                if e is None:
                    continue
                if not isinstance(e, dict) or not all(is_int(e.get(n)) for n in names):
                    return False
    return True


# ---------------------------------------------------------------- reasons

def ja_reason(line):
    d = obj(line)
    if d is None:
        return "malformed", None
    data = d.get("data")
    rsl = data.get("RSL") if isinstance(data, dict) else None
    if not isinstance(rsl, list) or not rsl or not isinstance(rsl[0], dict) or rsl[0].get("RS") is None:
        return "ja_no_result", d
    desc = getp(rsl[0], "RS", "desc")
    dd = obj(desc) if isinstance(desc, str) else None
    if dd is None or dd.get("TJXX_90d") is None:
        return "ja_bad_desc", d
    return None, d


def last_match(items, label, field):
    found = False
    val = None
    for e in items or []:
        if isinstance(e, dict) and e.get("slice_name") == label:
            found, val = True, e.get(field)
    return text(val) if found else ""


def tz_reason(line):
    d = obj(line)
    if d is None:
        return "malformed", None
    if not tz_ints_ok(d.get("data")):
        return "tz_bad_integer", d
    mbs = getp(d, "data", "mb_infos")
    ci = mbs[0].get("credit_info") if isinstance(mbs, list) and mbs and isinstance(mbs[0], dict) else None
    if ci is None:
        return "tz_no_credit_info", d
    for lst, label, field in (("eveSums", "m1", "loan_offer_sum"), ("platform_Infos", "m6", "verif_count")):
        for e in ci.get(lst) or []:
            if isinstance(e, dict) and e.get("slice_name") == label and e.get(field) is None:
                return "tz_null_counter", d
    return None, d


BR_PATHS = [("m3", "id", "nbank", "tot_mons"), ("m6", "cell", "nbank", "oth_orgnum"),
            ("m12", "id", "nbank", "nsloan_orgnum"), ("m12", "cell", "nbank", "night_allnum")]


def br_values(d):
    """(values of the four paths, any bad level)."""
    bad = False
    out = []
    for path in BR_PATHS:
        cur = d.get("ApplyLoanStr")
        val = ""
        for i, key in enumerate(path):
            if cur is None:
                break
            lv = level(cur)
            if lv is None:
                bad = True
                cur = None
                break
            cur = lv.get(key)
        else:
            val = "" if cur is None else text(cur)
        out.append(val)
    return out, bad


def br_reason(line):
    d = obj(line)
    if d is None:
        return "malformed", None
    if d.get("idCard") is None:
        return "br_no_id", d
    if br_values(d)[1]:
        return "br_bad_level", d
    return None, d


REASONS = {"ja": ja_reason, "tz": tz_reason, "br": br_reason}
TABLES = {"ja": "ja_feed", "tz": "tz_feed", "br": "br_feed"}


def decoded(folder: str, feed: str):
    """(row, reason, doc) for non-blank lines of a batch feed."""
    for r in table(folder, TABLES[feed]):
        if blank(r["line"]):
            continue
        reason, d = REASONS[feed](r["line"])
        yield r, reason, d


def ja_features(folder):
    out = []
    for r, reason, d in decoded(folder, "ja"):
        if reason is None:
            desc = obj(d["data"]["RSL"][0]["RS"]["desc"])
            out.append((text(d.get("realName")), text(d.get("idCard")), text(getp(desc, "TJXX_90d", "regfirsttime"))))
    return out


def tz_features(folder):
    out = []
    for r, reason, d in decoded(folder, "tz"):
        if reason is None:
            ci = d["data"]["mb_infos"][0]["credit_info"]
            out.append((text(d.get("idCard")), last_match(ci.get("eveSums"), "m1", "loan_offer_sum"),
                        last_match(ci.get("platform_Infos"), "m6", "verif_count"),
                        last_match(ci.get("refInfos"), "m1", "ave_repay_amount_level")))
    return out


def br_features(folder):
    out = []
    for r, reason, d in decoded(folder, "br"):
        if reason is None:
            out.append((text(d.get("idCard")), *br_values(d)[0]))
    return out


def quarantine(folder):
    out = []
    for feed in ("ja", "tz", "br"):
        for r, reason, d in decoded(folder, feed):
            if reason is not None:
                out.append((feed, r["file_name"], r["line"], reason))
    return out


def profile(folder):
    ja, tz, br = ja_features(folder), tz_features(folder), br_features(folder)
    tz_by, br_by = defaultdict(list), defaultdict(list)
    for t in tz:
        tz_by[t[0]].append(t)
    for b in br:
        br_by[b[0]].append(b)
    out = []
    for j in ja:
        if j[1] is None:
            continue
        for t in tz_by.get(j[1], []):
            for b in br_by.get(j[1], []):
                out.append((j[0], j[1], j[2], t[1], t[2], t[3], b[1], b[2], b[3], b[4]))
    return out


def monthly_activity(folder):
    groups = defaultdict(lambda: [0, set()])
    for feed in ("ja", "tz", "br"):
        for r, reason, d in decoded(folder, feed):
            if reason is None:
                g = groups[(feed, r["landed_at"].strftime("%Y-%m"))]
                g[0] += 1
                if d.get("idCard") is not None:
                    g[1].add(text(d.get("idCard")))
    return [(f, m, n, len(ids)) for (f, m), (n, ids) in groups.items()]


def latest_reports(folder):
    best, counts = {}, Counter()
    for feed in ("ja", "tz", "br"):
        for r, reason, d in decoded(folder, feed):
            if reason is None and d.get("idCard") is not None:
                key = (feed, text(d["idCard"]))
                counts[key] += 1
                cand = (r["landed_at"], r["line"].encode("utf-8"), r["file_name"].encode("utf-8"))
                if key not in best or cand > best[key][0]:
                    best[key] = (cand, r)
    return [(f, i, r["file_name"], r["landed_at"], r["line"], counts[(f, i)]) for (f, i), (_, r) in best.items()]


def carrier_distribution(folder):
    g = defaultdict(lambda: [0, set()])
    for r in table(folder, "ja_feed"):
        if blank(r["line"]):
            continue
        d = obj(r["line"])
        if d is None:
            continue
        isp = getp(d, "data", "ISPNUM")
        isp = isp if isinstance(isp, dict) else {}
        k = (text(isp.get("province")), text(isp.get("city")), text(isp.get("isp")))
        g[k][0] += 1
        if d.get("idCard") is not None:
            g[k][1].add(text(d["idCard"]))
    return [(*k, n, len(s)) for k, (n, s) in g.items()]


def flat_clean(folder, table_name, columns):
    out = []
    for r in table(folder, table_name):
        if blank(r["line"]):
            continue
        d = obj(r["line"])
        if d is None:
            continue
        out.append(tuple(text(d.get(c)) for c in columns))
    return out


def duplicate_lines(folder, table_name):
    g = defaultdict(list)
    for r in table(folder, table_name):
        if not blank(r["line"]):
            g[r["line"]].append(r)
    out = []
    for line, rs in g.items():
        if len(rs) >= 2:
            out.append((table_name, line, len(rs), len({x["file_name"] for x in rs}),
                        min(x["landed_at"] for x in rs), max(x["landed_at"] for x in rs)))
    return out


ID_W = [7, 9, 10, 5, 8, 4, 2, 1, 6, 3, 7, 9, 10, 5, 8, 4, 2]
ID_C = "10X98765432"


def id_problem(s: str):
    if re.search(r"^\s|\s$", s):
        return "white_space"
    if s.endswith("x"):
        return "lower_case_x"
    if len(s) != 18:
        return "length"
    if not re.fullmatch(r"[0-9]{17}[0-9X]", s):
        return "characters"
    if s[17] != ID_C[sum(int(c) * w for c, w in zip(s[:17], ID_W)) % 11]:
        return "check_digit"
    return None


# ---------------------------------------------------------------- long-form tables

JA_WINDOWS = ["TJXX_3d", "TJXX_30d", "TJXX_60d", "TJXX_90d", "TJXX_180d", "TJXX"]
JA_MEASURES = {"reg": ["times", "platforms", "lasttime", "firsttime"], "app": ["times", "platforms", "money", "lasttime", "firsttime"],
               "loan": ["times", "platforms", "money", "firsttime", "lasttime"], "rej": ["times", "platforms", "firsttime", "lasttime"]}


def objects(folder, name):
    for r in table(folder, name):
        if blank(r["line"]):
            continue
        d = obj(r["line"])
        if d is not None:
            yield r, d


def ja_window_stats(folder):
    out = []
    for r, d in objects(folder, "ja_feed"):
        rsl = getp(d, "data", "RSL")
        for pos, e in enumerate(rsl if isinstance(rsl, list) else []):
            desc = getp(e, "RS", "desc")
            dd = obj(desc) if isinstance(desc, str) else None
            if dd is None:
                continue
            for w in JA_WINDOWS:
                st = dd.get(w)
                if not isinstance(st, dict):
                    continue
                for a, ms in JA_MEASURES.items():
                    for scope, suf in (("all", ""), ("bank", "_bank"), ("nonbank", "_nonbank")):
                        vals = [text(st.get(f"{a}{m}{suf}")) if m in ms else None for m in ("times", "platforms", "money", "firsttime", "lasttime")]
                        out.append((text(d.get("idCard")), pos, text(getp(e, "IFT")), w, a, scope, *vals))
    return out


def br_apply_metrics(folder):
    out = []
    for r, d in objects(folder, "br_feed"):
        a = level(d.get("ApplyLoanStr"))
        for w, wv in (a or {}).items():
            for s, sv in (level(wv) or {}).items():
                for c, cv in (level(sv) or {}).items():
                    for m, v in (level(cv) or {}).items():
                        out.append((text(d.get("idCard")), text(d.get("swift_number")), w, s, c, m, text(v)))
    return out


def br_decisions(folder):
    out = []
    for r, d in objects(folder, "br_feed"):
        rs = level(d.get("RiskStrategy")) or {}
        rsr = level(rs.get("Rule")) or {}
        rule = level(d.get("Rule")) or {}
        res = level(rule.get("result")) or {}
        flag = level(d.get("Flag")) or {}
        out.append(tuple(text(x) for x in (
            d.get("idCard"), d.get("swift_number"), d.get("code"), rs.get("product_type"), rs.get("product_name"),
            rs.get("strategy_id"), rs.get("strategy_version"), rs.get("platform"), rs.get("scene"), rs.get("final_decision"),
            rsr.get("decision"), rsr.get("weight"), res.get("final_decision"), res.get("final_weight"),
            flag.get("applyloanstr"), flag.get("riskstrategy"), flag.get("ruleapplyloan"))))
    return out


def br_rule_hits(folder):
    out = []
    for r, d in objects(folder, "br_feed"):
        hits = level((level(d.get("Rule")) or {}).get("hit_rules")) or {}
        for rid, entry in (level(hits.get("ruleapplyloan")) or {}).items():
            e = level(entry) or {}
            out.append((text(d.get("idCard")), text(d.get("swift_number")), rid, text(e.get("name_rule")), text(e.get("weight"))))
    return out


def tz_slice_lookup(folder, specs):
    out = []
    for r, reason, d in decoded(folder, "tz"):
        if reason is None:
            ci = d["data"]["mb_infos"][0]["credit_info"]
            for lst, label, field in specs:
                out.append((text(d.get("idCard")), text(getp(d, "data", "report_info", "report_no")), lst, label, field,
                            last_match(ci.get(lst), label, field)))
    return out


def phone_links(folder):
    links = Counter()
    for feed in ("ja", "tz", "br"):
        for r, d in objects(folder, TABLES[feed]):
            if d.get("idCard") is None:
                continue
            found = set()
            if d.get("mobile") is not None:
                found.add((text(d["mobile"]), "mobile"))
            if feed == "tz":
                for key, rel in (("mb_infos", "own"), ("relationPhone_infos", "related")):
                    items = getp(d, "data", key)
                    for e in items if isinstance(items, list) else []:
                        if isinstance(e, dict) and e.get("phone_number") is not None:
                            found.add((text(e["phone_number"]), rel))
            for phone, rel in found:
                links[(text(d["idCard"]), phone, rel)] += 1
    return [(i, p, rel, n) for (i, p, rel), n in links.items()]


def components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, p, _, _ in links:
        a, b = find(("i", i)), find(("p", p))
        if a != b:
            parent[a] = b
    groups = defaultdict(set)
    phones = defaultdict(set)
    for i, p, _, _ in links:
        groups[find(("i", i))].add(i)
        phones[find(("i", i))].add(p)
    out = []
    for root, ids in groups.items():
        for i in ids:
            out.append((i, min(ids), len(ids), len(phones[root])))
    return out


def shared_pairs(links):
    by_phone = defaultdict(lambda: defaultdict(set))
    for i, p, rel, _ in links:
        by_phone[p][i].add(rel)
    pairs = defaultdict(lambda: [set(), set()])
    for p, ids in by_phone.items():
        keys = sorted(ids)
        for x in range(len(keys)):
            for y in range(x + 1, len(keys)):
                a, b = keys[x], keys[y]
                if a.encode() > b.encode():
                    a, b = b, a
                pairs[(a, b)][0].add(p)
                pairs[(a, b)][1] |= ids[a] | ids[b]
    return [(a, b, len(ps), tuple(sorted(rels))) for (a, b), (ps, rels) in pairs.items()]


# ---------------------------------------------------------------- more tables and summaries

REF = ["max_repay_amount_level", "ave_apply_request_amount_level", "max_overdue_amount_level", "ave_overdue_repay_amount_level",
       "ave_loan_offer_amount_level", "max_overdue_delay_level", "max_overdue_repay_amount_level", "max_loan_offer_amount_level",
       "ave_overdue_repay_delay_level", "max_apply_request_amount_level", "ave_overdue_amount_level", "ave_repay_amount_level",
       "ave_overdue_delay_level", "max_overdue_repay_delay_level"]


def tz_credit_slices(folder):
    out = []
    for r, d in objects(folder, "tz_feed"):
        if not tz_ints_ok(d.get("data")):
            continue
        mbs = getp(d, "data", "mb_infos")
        for pp, mb in enumerate(mbs if isinstance(mbs, list) else []):
            ci = mb.get("credit_info") if isinstance(mb, dict) else None
            if not isinstance(ci, dict):
                continue
            for lst, names in (("eveSums", EVE), ("platform_Infos", PLAT), ("refInfos", REF)):
                items = ci.get(lst)
                for pos, e in enumerate(items if isinstance(items, list) else []):
                    e = e if isinstance(e, dict) else {}
                    for m in names:
                        out.append((text(d.get("idCard")), text(getp(d, "data", "report_info", "report_no")), pp,
                                    text(mb.get("phone_number")), lst, pos, text(e.get("slice_name")), m, text(e.get(m))))
    return out


def tz_header(folder):
    out = []
    for r, d in objects(folder, "tz_feed"):
        data = d.get("data") if isinstance(d.get("data"), dict) else {}
        b = data.get("basic_info") if isinstance(data.get("basic_info"), dict) else {}
        ri = data.get("report_info") if isinstance(data.get("report_info"), dict) else {}
        score = lambda v: v if isinstance(v, int) and not isinstance(v, bool) and is_int(v) else None
        out.append(tuple([text(d.get(c)) for c in ("msg", "realName", "code", "idCard", "mobile")]
                         + [text(ri.get("time")), text(ri.get("report_no")), text(data.get("version")),
                            score(data.get("score_l")), score(data.get("score_s"))]
                         + [text(b.get(c)) for c in ("name", "idcard_location", "idcard", "phone_number_location", "phone_number", "operator_type")]))
    return out


def usable(folder):
    """(feed, row, doc) for usable lines."""
    for feed in ("ja", "tz", "br"):
        for r, reason, d in decoded(folder, feed):
            if reason is None:
                yield feed, r, d


def quality_daily(folder):
    g = defaultdict(lambda: [0, 0, set()])
    for feed in ("ja", "tz", "br"):
        for r, reason, d in decoded(folder, feed):
            k = (feed, r["landed_at"].date())
            g[k][0] += 1
            if reason is not None:
                g[k][1] += 1
            elif d.get("idCard") is not None:
                g[k][2].add(text(d["idCard"]))
    return [(f, day, a, b, len(c)) for (f, day), (a, b, c) in g.items()]


def per_feed_counts(folder):
    c = Counter()
    for feed, r, d in usable(folder):
        if d.get("idCard") is not None:
            c[(feed, text(d["idCard"]))] += 1
    return c


def top_applicants(folder, k=10):
    c = per_feed_counts(folder)
    out = []
    for feed in ("ja", "tz", "br"):
        items = [(i, n) for (f, i), n in c.items() if f == feed]
        total = sum(n for _, n in items)
        items.sort(key=lambda x: (-x[1], x[0].encode()))
        for rank, (i, n) in enumerate(items[:k], start=1):
            out.append((feed, rank, i, n, n / total))
    return out


def fanout(folder, k=20):
    c = per_feed_counts(folder)
    ids = {i for (_, i) in c}
    rows = []
    for i in ids:
        ja, tz, br = c[("ja", i)], c[("tz", i)], c[("br", i)]
        if ja and tz and br:
            rows.append((i, ja, tz, br, ja * tz * br))
    total = sum(r[4] for r in rows)
    rows.sort(key=lambda x: (-x[4], x[0].encode()))
    return [(rank, i, a, t, b, p, p / total) for rank, (i, a, t, b, p) in enumerate(rows[:k], start=1)]


def window_consistency(folder):
    out = []
    for r, d in objects(folder, "ja_feed"):
        rsl = getp(d, "data", "RSL")
        for pos, e in enumerate(rsl if isinstance(rsl, list) else []):
            desc = getp(e, "RS", "desc")
            dd = obj(desc) if isinstance(desc, str) else None
            if dd is None:
                continue
            for s, l in zip(JA_WINDOWS, JA_WINDOWS[1:]):
                for a in JA_MEASURES:
                    for scope, suf in (("all", ""), ("bank", "_bank"), ("nonbank", "_nonbank")):
                        for m in ("times", "platforms"):
                            sv, lv = getp(dd, s, f"{a}{m}{suf}"), getp(dd, l, f"{a}{m}{suf}")
                            if isinstance(sv, str) and isinstance(lv, str) and re.fullmatch("[0-9]+", sv) and re.fullmatch("[0-9]+", lv):
                                if int(sv) > int(lv):
                                    out.append((text(d.get("idCard")), pos, m, a, scope, s, l, int(sv), int(lv)))
    return out


def lateness(folder):
    c = Counter()
    for r, d in objects(folder, "tz_feed"):
        t = getp(d, "data", "report_info", "time")
        lag = None
        if isinstance(t, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
            import datetime as _dt
            try:
                day = _dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").date()
                lag = (r["landed_at"].date() - day).days
            except ValueError:
                lag = None
        c[lag] += 1
    return list(c.items())


def _dec(v):
    return int(v) if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v) and -2 ** 63 <= int(v) < 2 ** 63 else None


def latest_docs(folder):
    best = {}
    for feed, r, d in usable(folder):
        if d.get("idCard") is None:
            continue
        key = (feed, text(d["idCard"]))
        cand = (r["landed_at"], r["line"].encode("utf-8"), r["file_name"].encode("utf-8"))
        if key not in best or cand > best[key][0]:
            best[key] = (cand, d)
    return best


def score_vs_decision(folder):
    best = latest_docs(folder)
    c = Counter()
    for (feed, i), (_, t) in best.items():
        if feed != "tz" or ("br", i) not in best:
            continue
        score = t["data"].get("score_l")
        band = None if score is None else (score // 50) * 50
        label = (level(best[("br", i)][1].get("RiskStrategy")) or {}).get("final_decision")
        c[(band, text(label))] += 1
    return [(b, d, n) for (b, d), n in c.items()]


def feature_matrix(folder):
    best = latest_docs(folder)
    out = []
    for (feed, i), (_, d) in best.items():
        if feed != "ja" or ("tz", i) not in best or ("br", i) not in best:
            continue
        desc = obj(d["data"]["RSL"][0]["RS"]["desc"])
        t = best[("tz", i)][1]
        b = best[("br", i)][1]
        ci = t["data"]["mb_infos"][0]["credit_info"]
        vals, _ = br_values(b)
        label = (level(b.get("RiskStrategy")) or {}).get("final_decision")
        out.append((i, *[_dec(getp(desc, "TJXX_90d", f"{a}times")) for a in ("reg", "app", "loan", "rej")],
                    t["data"].get("score_l"), t["data"].get("score_s"),
                    _dec(last_match(ci.get("eveSums"), "m1", "loan_offer_sum")),
                    _dec(last_match(ci.get("platform_Infos"), "m6", "verif_count")),
                    *[_dec(v) for v in vals], text(label)))
    return out


def score_bands(folder):
    bands = defaultdict(list)
    for row in tz_header(folder):
        id_card, score_l, score_s = row[3], row[8], row[9]
        bands[None if score_l is None else score_l // 50 * 50].append((id_card, score_s))
    out = []
    for band, rows in bands.items():
        short = [s for _, s in rows if s is not None]
        out.append((band, len(rows), len({i for i, _ in rows if i is not None}), sum(short) / len(short) if short else None))
    return out


def decision_summary(folder):
    groups, whole = defaultdict(list), Counter()
    for row in br_decisions(folder):
        product, strategy, decision = row[4], row[5], row[9]
        groups[product, strategy, decision].append(row[0])
        whole[product, strategy] += 1
    return [(*key, len(ids), len(set(ids) - {None}), len(ids) / whole[key[:2]]) for key, ids in groups.items()]


def rule_hit_rates(folder):
    reports = sum(1 for _ in objects(folder, "br_feed"))
    ids, names = defaultdict(list), defaultdict(Counter)
    for id_card, _, rule, name, _ in br_rule_hits(folder):
        ids[rule].append(id_card)
        if name is not None:
            names[rule][name] += 1
    commonest = lambda c: min(c, key=lambda name: (-c[name], name), default=None)
    return [(rule, commonest(names[rule]), len(own), len(set(own) - {None}), len(own) / reports) for rule, own in ids.items()]


def feed_coverage(folder):
    seen = defaultdict(lambda: (Counter(), []))
    for feed, row, doc in usable(folder):
        if doc.get("idCard") is not None:
            counts, landed = seen[text(doc["idCard"])]
            counts[feed] += 1
            landed.append(row["landed_at"])
    return [(i, c["ja"], c["tz"], c["br"], len(c) == 3, min(at), max(at)) for i, (c, at) in seen.items()]
