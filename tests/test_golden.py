"""Hand-written records with known answers, and one record per invalid-line rule.

All names, identity numbers and values below are made up for the test.
"""

import datetime as dt

import pytest

from dossier.operators import features as feat
from dossier.operators.reports import br_reports, ja_reports, tz_reports
from dossier.sources.lines import LINE_DDL

JA = [
    '{"realName":"Ann","idCard":"001","data":{"ISPNUM":{"province":"P1","city":"C1","isp":"I1"},"RSL":[{"RS":{"desc":"{\\"TJXX_30d\\":{\\"regfirsttime\\":\\"2018-02-20\\"},\\"TJXX_90d\\":{\\"regfirsttime\\":\\"2018-01-02\\"}}"}},{"RS":{"desc":"{\\"TJXX_90d\\":{\\"regfirsttime\\":\\"decoy\\"}}"}}]}}',
    '{"realName":"Bo","idCard":"002","data":{"RSL":[{"RS":{"desc":"{\\"TJXX_90d\\":{\\"regfirsttime\\":null}}"}}]}}',
    '{"realName":"张三","idCard":"003","data":{"RSL":[{"RS":{"desc":"{\\"TJXX_90d\\":{\\"regfirsttime\\":\\"2018-03-04\\"}}"}}]}}',
    '{"realName":"NoTZ","idCard":"004","data":{"RSL":[{"RS":{"desc":"{\\"TJXX_90d\\":{\\"regfirsttime\\":\\"2018-04-05\\"}}"}}]}}',
    '{"realName":"NoKey","idCard":null,"data":{"RSL":[{"RS":{"desc":"{\\"TJXX_90d\\":{\\"regfirsttime\\":\\"2018-05-06\\"}}"}}]}}',
    "   ",
]
TZ = [
    '{"idCard":"001","data":{"mb_infos":[{"credit_info":{"eveSums":[{"slice_name":"m1","loan_offer_sum":1},{"slice_name":"m1","loan_offer_sum":2},{"slice_name":"m3","loan_offer_sum":9}],"platform_Infos":[{"slice_name":"m6","verif_count":5}],"refInfos":[{"slice_name":"m1","ave_repay_amount_level":"B"}]}},{"credit_info":{"eveSums":[{"slice_name":"m1","loan_offer_sum":99}],"platform_Infos":[],"refInfos":[]}}]}}',
    '{"idCard":"002","data":{"mb_infos":[{"credit_info":{"eveSums":[],"platform_Infos":[],"refInfos":[]}}]}}',
    '{"idCard":"003","data":{"mb_infos":[{"credit_info":{"eveSums":[{"slice_name":"m1","loan_offer_sum":0},{"slice_name":null,"loan_offer_sum":7}],"platform_Infos":[{"slice_name":"m1","verif_count":4}],"refInfos":[{"slice_name":"m1","ave_repay_amount_level":"A"},{"slice_name":"m1","ave_repay_amount_level":null}]}}]}}',
    '{"idCard":null,"data":{"mb_infos":[{"credit_info":{"eveSums":[],"platform_Infos":[],"refInfos":[]}}]}}',
]
BR = [
    '{"idCard":"001","ApplyLoanStr":{"m3":{"id":{"nbank":{"tot_mons":2}}},"m6":{"cell":{"nbank":{"oth_orgnum":"3"}}},"m12":{"id":{"nbank":{"nsloan_orgnum":4}},"cell":{"nbank":{"night_allnum":0}}}}}',
    '{"idCard":"002"}',
    '{"idCard":"003","ApplyLoanStr":"{\\"m3\\":{\\"id\\":{\\"nbank\\":{\\"tot_mons\\":\\"1\\"}}}}"}',
    '{"idCard":"003","ApplyLoanStr":{"m3":{"id":{"nbank":{"tot_mons":null}}},"m6":"{\\"cell\\":{\\"nbank\\":{\\"oth_orgnum\\":6}}}"}}',
    '{"idCard":"004","ApplyLoanStr":{}}',
]
EXPECTED = [
    ("Ann", "001", "2018-01-02", "2", "5", "B", "2", "3", "4", "0"),
    ("Bo", "002", None, "", "", "", "", "", "", ""),
    ("张三", "003", "2018-03-04", "0", "", None, "1", "", "", ""),
    ("张三", "003", "2018-03-04", "0", "", None, "", "6", "", ""),
]
LANDED = dt.datetime(2018, 1, 1, 12, 0, 0)


def lines(spark, texts, name="f.json"):
    return spark.createDataFrame([(name, LANDED, t) for t in texts], LINE_DDL)


INVALID = [
    ("ja", '{"idCard":', "malformed"),
    ("ja", "﻿" + '{"idCard":"1"}', "malformed"),
    ("ja", '{"idCard":"1","data":null}', "ja_no_result"),
    ("ja", '{"idCard":"1","data":{"RSL":[]}}', "ja_no_result"),
    ("ja", '{"idCard":"1","data":{"RSL":[{"RS":{"desc":"not json"}}]}}', "ja_bad_desc"),
    ("ja", '{"idCard":"1","data":{"RSL":[{"RS":{"desc":"{\\"TJXX_90d\\":null}"}}]}}', "ja_bad_desc"),
    ("tz", '{"idCard":"1","data":{"mb_infos":[]}}', "tz_no_credit_info"),
    ("tz", '{"idCard":"1","data":{"mb_infos":[{"credit_info":null}]}}', "tz_no_credit_info"),
    ("tz", '{"idCard":"1","data":{"mb_infos":[{"credit_info":{"eveSums":[{"slice_name":"m1"}]}}]}}', "tz_null_counter"),
    ("tz", '{"idCard":"1","data":{"mb_infos":[{"credit_info":{"platform_Infos":[{"slice_name":"m6","verif_count":null}]}}]}}', "tz_null_counter"),
    ("tz", '{"idCard":"1","data":{"score_l":"700","mb_infos":[{"credit_info":{}}]}}', "tz_bad_integer"),
    ("tz", '{"idCard":"1","data":{"mb_infos":[{"credit_info":{"sections":[{"verif_count":3.5}]}}]}}', "tz_bad_integer"),
    ("br", '{"ApplyLoanStr":{}}', "br_no_id"),
    ("br", '{"idCard":"1","ApplyLoanStr":{"m3":5}}', "br_bad_level"),
    ("br", '{"idCard":"1","ApplyLoanStr":{"m12":{"cell":"text"}}}', "br_bad_level"),
    ("br", '{"idCard":"1","ApplyLoanStr":"[1,2]"}', "br_bad_level"),
]


@pytest.mark.parametrize("feed,line,reason", INVALID)
def test_invalid_reason(spark, feed, line, reason):
    decode = {"ja": ja_reports, "tz": tz_reports, "br": br_reports}[feed]
    assert [r.reason for r in decode(lines(spark, [line])).collect()] == [reason]


def test_valid_lines_pass(spark):
    ok = ['  {"idCard":"1","ApplyLoanStr":"{}"}\r', '{"idCard":"1","ApplyLoanStr":null,"idCard":"2"}']
    rows = feat.br_features(br_reports(lines(spark, ok))).collect()
    assert sorted(r.idCard for r in rows) == ["1", "2"]
