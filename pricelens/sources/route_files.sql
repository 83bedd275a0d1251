-- Delivered files and directories assigned to one configured layout.
select path, modified, mask, format from routed_deliveries
