"""The call, SMS and status audits, which transform DataFrames into named findings.

Each ``audit`` function takes two input DataFrames and the rules. ``scope`` lists extra join keys
present in both inputs, so multiple days or branches can be audited independently in one pass.
"""
