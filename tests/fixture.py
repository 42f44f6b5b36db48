"""A small hand-built pair of reports whose expected results are worked out by hand.

All rows are made up for the tests. ``R`` lists USD, EUR, GBP, CAD and MXN
rates; rows t4-t9 carry odd values on purpose (lower-case flags, an unusable
rate, an unlisted currency, an unknown state), and one chargeback row has no
transaction.
"""

from cardmetrics.sources.reports import ACCEPTANCE_SCHEMA, CHARGEBACK_SCHEMA

R = '{"USD":1,"EUR":0.8,"GBP":0.5,"CAD":1.25,"MXN":20}'

ACCEPTANCE_ROWS = [
    ("t1", "TRUE", "P", "r1", "2019-01-06T23:59:59.000Z", "ACCEPTED", "TRUE", "100.00", "US", "USD", R),
    ("t2", "TRUE", "P", "r2", "2019-01-06T10:00:00.000Z", "ACCEPTED", "FALSE", "80.00", "FR", "EUR", R),
    ("t3", "TRUE", "P", "r3", "2019-01-06T11:00:00.000Z", "DECLINED", "FALSE", "50.00", "UK", "GBP", R),
    ("t4", "TRUE", "P", "r4", "2019-01-07T00:00:00.000Z", "ACCEPTED", "true", "125.00", "CA", "CAD", R),
    ("t5", "TRUE", "P", "r5", "2019-01-07T08:00:00.000Z", "DECLINED", None, "2000.00", "MX", "MXN", R),
    ("t6", "TRUE", "P", "r6", "2019-01-07T09:00:00.000Z", "ACCEPTED", "FALSE", "877.00", "FR", "EUR", '{"EUR":0.8765}'),
    ("t7", "TRUE", "P", "r7", "2019-01-08T09:00:00.000Z", "ACCEPTED", "FALSE", "10.00", "FR", "EUR", '{"EUR":0.0004}'),
    ("t8", "TRUE", "P", "r8", "2019-01-09T09:00:00.000Z", "DECLINED", "FALSE", "140.00", "AU", "AUD",
     '{"USD":1,"AUD":1.4}'),
    ("t9", "FALSE", "P", "r9", "2019-01-09T10:00:00.000Z", "PENDING", "FALSE", "30.00", "UK", "GBP", '{"USD":1}'),
]

CHARGEBACK_ROWS = [
    ("t1", "TRUE", "P", "FALSE"),
    ("t2", "TRUE", "P", "TRUE"),
    ("t3", "TRUE", "P", "TRUE"),
    ("t6", "TRUE", "P", "FALSE"),
    ("t7", "TRUE", "P", "FALSE"),
    ("t8", "TRUE", "P", "FALSE"),
    ("x1", "TRUE", "P", "TRUE"),
]


def frames(spark, acceptance=ACCEPTANCE_ROWS, chargebacks=CHARGEBACK_ROWS):
    return (spark.createDataFrame(acceptance, ACCEPTANCE_SCHEMA),
            spark.createDataFrame(chargebacks, CHARGEBACK_SCHEMA))
