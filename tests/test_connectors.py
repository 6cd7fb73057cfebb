"""Options of the Kafka source and sink, and the consumer on its steady trigger."""
from orderlens.sources.topic import kafka_read_options


def test_kafka_source_reads_one_topic_from_the_earliest_offset():
    assert kafka_read_options("broker:9092") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ecommerce-orders",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_kafka_stream_bounds_each_micro_batch():
    from orderlens.sources.topic import kafka_stream_options

    options = kafka_stream_options("broker:9092", min_partitions=64)
    assert options["maxOffsetsPerTrigger"] == "5000000" and options["minPartitions"] == "64"
    assert "maxOffsetsPerTrigger" not in kafka_stream_options("broker:9092", max_offsets_per_trigger=None)
