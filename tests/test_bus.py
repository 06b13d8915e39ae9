"""Bus options: replay from the earliest offset, security supplied by the caller."""

from farewatch.sources.bus import BusSecurity, sink_options, source_options


def test_source_reads_from_earliest_with_caller_security():
    # made-up credentials and host, for the test only
    sec = BusSecurity(username="user-for-test", password="not-a-real-secret")
    opts = source_options("broker.example:9092", "flight-quotes", sec, group_prefix="farewatch")
    assert opts["startingOffsets"] == "earliest" and opts["subscribe"] == "flight-quotes"
    assert "auto.offset.reset" not in opts and "kafka.auto.offset.reset" not in opts
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user-for-test"' in opts["kafka.sasl.jaas.config"]
    assert opts["groupIdPrefix"] == "farewatch"
    assert sink_options("broker.example:9092") == {"kafka.bootstrap.servers": "broker.example:9092"}
