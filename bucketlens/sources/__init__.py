"""Readers and writers. All paths are Hadoop URIs, so local directories, HDFS and object stores are supported."""
