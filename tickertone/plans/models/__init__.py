"""Models trained on the data: word polarities, classifiers, clusters, peers and topics."""
