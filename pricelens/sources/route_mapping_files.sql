-- Code-mapping workbooks assigned to their competitor.
select path, modified, idrival from mapping_deliveries
